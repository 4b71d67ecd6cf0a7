import gzip
import hashlib
import json

from tallyhouse.llm.jobs import archived_pages
from tallyhouse.llm.warc import (
    normalise_archives,
    read_archives,
    read_index,
    write_archives,
)
from tests.llm.support import table, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows


def make_warc_record(block: bytes, record_type: str = "resource") -> bytes:
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record(b"about", "warcinfo"),
        make_warc_record(b""),
        make_warc_record(make_warc_record(b"inside")),
        make_warc_record(bytes(range(256)) * 9000),
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    source.mkdir()
    (source / "crawl 1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for _ in range(2):
        report_df = normalise_archives(spark, str(source), str(target))
    assert collect_sorted_rows(report_df.drop("source")) == [
        ("crawl 1.warc.gz", 4, None)
    ]
    assert sorted(path.name for path in target.iterdir()) == [
        "crawl 1.warc.gz",
        "crawl 1.warc.gz.index.jsonl",
    ]

    archive = (target / "crawl 1.warc.gz").read_bytes()
    entries = map(
        json.loads, (target / "crawl 1.warc.gz.index.jsonl").read_text().splitlines()
    )
    members = [
        archive[entry["offset"] : entry["offset"] + entry["length"]]
        for entry in entries
    ]
    assert (
        list(map(gzip.decompress, members)) == records and b"".join(members) == archive
    )

    warcinfo_index_df = read_index(spark, str(target)).filter(
        "record_type = 'warcinfo'"
    )
    assert collect_sorted_rows(
        read_archives(warcinfo_index_df, str(target)).select("payload")
    ) == [(b"about",)]


def test_corrupt_files_are_reported_and_not_published(spark, tmp_path):
    # All but the last two files are intentionally corrupted for this test.
    files = {
        "cut_stream": gzip.compress(make_warc_record(b"abc"))[:-12],
        "cut_record": gzip.compress(make_warc_record(b"abcdefgh")[:-8]),
        "no_length": gzip.compress(b"WARC/1.0\r\n\r\n"),
        "no_warc": gzip.compress(b"hello"),
        "no_gzip": b"hello",
        "empty": gzip.compress(b""),
        "members": gzip.compress(make_warc_record(b"a"))
        + gzip.compress(make_warc_record(b"b")),
    }
    for name, content in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report_df = normalise_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(
        report_df.selectExpr("archive", "records", "error IS NOT NULL")
    ) == [
        *[(None, None, True)] * 5,
        ("empty.warc.gz", 0, False),
        ("members.warc.gz", 2, False),
    ]
    assert len(list((tmp_path / "out").iterdir())) == 4


def test_payloads_and_urls_round_trip(spark, tmp_path):
    nested_record = make_warc_record(b"x").decode()
    pages = [
        (1, "http://a.example/é", nested_record),
        (2, None, "\x00😀\r\n\r\n"),
        (3, "a b\r\nWARC-Type: x", "é" * 2_000_000),
    ]
    streams_dir = str(tmp_path / "streams")
    seekable_dir = str(tmp_path / "seekable")
    pages_df = table(spark, pages, "page_id long, url string, html string")
    write_archives(with_conflicting_columns(pages_df, "digest"), streams_dir)
    normalise_archives(spark, streams_dir, seekable_dir)
    result_df = read_archives(read_index(spark, seekable_dir), seekable_dir).select(
        "page_id", "url", "payload", "record_type"
    )
    expected_urls = ["http://a.example/é", "about:blank", "a%20b%0D%0AWARC-Type:%20x"]
    assert_same_rows(
        result_df,
        [
            (page_id, url, html.encode(), "response")
            for (page_id, _, html), url in zip(pages, expected_urls)
        ],
    )


def test_handles_revisit_records_and_edge_case_rows(
    spark, tmp_path, without_broadcasts
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    cases = [
        (1, None, None),
        (2, "", None),
        (3, below_threshold, None),
        (4, below_threshold, None),
        (None, at_threshold, None),
    ]
    cases += [
        (5, at_threshold, None),
        (5, at_threshold, None),
        (6, at_threshold, 5),
        *[(page_id, at_threshold, 5) for page_id in range(6, 60)],
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(page_id, "u", html) for page_id, html, _ in reversed(cases)]
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(archived_pages(spark, data_dir), expected)
