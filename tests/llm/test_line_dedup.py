import random
from itertools import combinations
from math import comb

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql.functions import col, udf

from tallyhouse.llm import line_dedup
from tallyhouse.llm.edit_keys import (
    COMMON_FLAG,
    HASH_BITS,
    MAX_WORD_WEIGHT,
    PHRASE_FLAG,
    SYMBOL_BITS,
    WEIGHT_SLOTS,
    GramKeys,
)
from tallyhouse.llm.line_dedup import LineSimilarity, deduplicate_lines
from tallyhouse.llm.simhash import FINGERPRINT_BITS, PigeonholeKeys, fingerprints
from tallyhouse.llm.staging import StagedTable
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    random_words,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in set(words)]
    return sum(
        1 << bit
        for bit in range(FINGERPRINT_BITS)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def levenshtein(source, target):
    offsets = np.arange(len(target) + 1)
    target_words = np.array(target)
    costs = offsets
    for i, word in enumerate(source, start=1):
        costs = np.append(
            i, np.minimum(costs[1:] + 1, costs[:-1] + (target_words != word))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs[-1]


def brute_force(rows, similarity):
    line_words = {
        (doc_id, position): regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())
        for doc_id, text in rows
        for position, line in enumerate(text.split("\n"))
    }

    nonempty_line_ids = [line_id for line_id, words in line_words.items() if words]

    def is_similar(a, b):
        return 100 * levenshtein(line_words[a], line_words[b]) <= (
            100 - similarity.percent
        ) * max(len(line_words[a]), len(line_words[b]))

    representatives = reference_connected_components(
        line_words,
        [pair for pair in combinations(nonempty_line_ids, 2) if is_similar(*pair)],
    )
    return [
        (
            doc_id,
            "\n".join(
                line
                for position, line in enumerate(text.split("\n"))
                if representatives[doc_id, position] == (doc_id, position)
            ),
        )
        for doc_id, text in rows
    ]


def generate_corpus(seed):
    """Generate lines with word substitutions and insertions, plus shuffled lines (same SimHash, large edit distance)."""
    rng, lines = random.Random(seed), []
    for n_words, cluster_size in ((30, 70), (12, 20), (50, 10)):
        base = random_words(rng, n_words)
        shuffled = rng.sample(base, n_words)
        lines += [
            replace_random_words(rng, base, rng.randint(0, 3))
            for _ in range(cluster_size)
        ]
        lines += [["12", *base], random_words(rng, 1) + base]
        lines += [shuffled, shuffled[1:], rng.sample(base, n_words)]
    lines += [random_words(rng, 9) for _ in range(30)] + [[]] * 5
    rng.shuffle(lines)
    return [
        (1000 - start, "\n".join(map(" ".join, lines[start : start + 4])))
        for start in range(0, len(lines), 4)
    ]


def test_line_dedup_matches_brute_force(spark):
    rows = generate_corpus(1)
    expected = brute_force(rows, LineSimilarity())
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )
    lines_before, lines_after = (
        {line for _, text in corpus for line in text.split("\n")}
        for corpus in (rows, expected)
    )
    assert len(lines_after) < len(lines_before) - 20


@pytest.mark.parametrize("percent", [80, 60, 45])
def test_lines_at_threshold_match_regardless_of_edit_positions(spark, percent):
    rng, lines = random.Random(percent), []
    for n_words in (3, 4, 5, 6, 9, 10, 11, 15, 24, 40):
        max_edits = n_words * (100 - percent) // 100
        for n_edits in (max_edits, max_edits + 1):
            for n_deleted, n_inserted in ((1, 1), (1, 0), (0, 1)):
                base = random_words(rng, n_words)
                edited = list(base)
                for i in reversed(range(n_edits)):
                    position = (2 * i + 1) * n_words // (2 * n_edits)
                    edited[position : position + n_deleted] = random_words(
                        rng, n_inserted
                    )
                lines += [base, edited]
    lines += [rng.choices(["on", "off", "up"], k=rng.randint(4, 12)) for _ in range(60)]
    rows = list(enumerate(map(" ".join, lines)))
    similarity = LineSimilarity(percent=percent)
    assert_same_rows(
        deduplicate_lines(documents(spark, rows), similarity).select("doc_id", "text"),
        brute_force(rows, similarity),
    )


def test_custom_similarity_with_shuffle_joins_matches_brute_force(
    spark, without_broadcasts
):
    rows = generate_corpus(2)
    similarity = LineSimilarity(percent=92, sure_bits=4, max_bits=12, blocks=5)
    assert_same_rows(
        deduplicate_lines(documents(spark, rows), similarity).select("doc_id", "text"),
        brute_force(rows, similarity),
    )


def test_skew_handling_and_task_count_do_not_change_result(spark, monkeypatch):
    for name, value in {
        "BUSY_FORMS": 6,
        "BUSY_COUNT_STEP": 2,
        "FORMS_PER_TASK": 20,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    rows = generate_corpus(4)
    expected = brute_force(rows, LineSimilarity())
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


@pytest.fixture
def edit_tests(monkeypatch):
    """Record the candidate pairs and the number of fetched lines for each edit-distance verification pass."""
    calls = []
    original_verified = line_dedup._verified

    def verified_spy(candidates, spellings, similarity):
        calls.append((candidates.select("form", "other").collect(), spellings.count()))
        return original_verified(candidates, spellings, similarity)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    return calls


def assert_equals_brute_force(spark, lines):
    rows = list(enumerate(map(" ".join, lines)))
    result_df = deduplicate_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, brute_force(rows, LineSimilarity()))


def test_lines_with_incidental_overlap_are_pruned_before_verification(
    spark, edit_tests
):
    rng, lines = random.Random(5), []
    common_words = random_words(rng, 200)
    for _ in range(40):
        rare_words = random_words(rng, 3)
        lines += [
            [*rng.sample(common_words, 20), *rare_words, *rng.sample(common_words, 20)]
            for _ in range(2)
        ]
    assert_equals_brute_force(spark, [*lines, replace_random_words(rng, lines[0], 8)])
    assert [n_fetched for _, n_fetched in edit_tests] == [2]


def test_near_miss_is_compared_with_each_cluster_member_at_most_once(spark, edit_tests):
    rng = random.Random(6)
    base = random_words(rng, 60)
    cluster = [replace_random_words(rng, base, 1) for _ in range(50)]
    rotated = [base[shift:] + base[:shift] for shift in (15, 30, 45)]
    assert_equals_brute_force(spark, cluster + rotated)
    _, (pairs, _) = edit_tests
    assert (
        len(pairs)
        == len(set(map(frozenset, pairs)))
        <= len(rotated) * (len(cluster) + 1)
    )


def test_length_filter_prunes_passage_contained_in_much_longer_line(spark, edit_tests):
    rng, lines = random.Random(11), []
    for n_appended in (10, 11, 12, 40, 200):
        passage = random_words(rng, 40)
        lines += [passage, passage + random_words(rng, n_appended)]
    assert_equals_brute_force(spark, lines)
    assert [n_fetched for _, n_fetched in edit_tests] == [2]


def test_verification_encodes_only_candidate_lines_once_each(
    spark, without_broadcasts, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_spelling = line_dedup._spelling

    @udf("string", useArrow=False)
    def count_calls(text):
        call_count.add(1)
        return text

    monkeypatch.setattr(
        line_dedup, "_spelling", lambda: count_calls(original_spelling())
    )
    rows = [
        (form_id, list(line_dedup.WORD_SYMBOLS[form_id : form_id + 20]))
        for form_id in range(50)
    ]
    pairs_df = table(
        spark, [(0, 1), (1, 0), (0, 2), (0, 3), (9, 9)], "form long, other long"
    )
    result_df = line_dedup._verified(
        pairs_df, table(spark, rows, "form long, symbols array<int>"), LineSimilarity()
    )
    assert_same_rows(result_df, [(1, 0), (2, 0)])
    assert call_count.value == 4


def test_lines_are_tokenized_once_without_broadcast_joins(
    spark, without_broadcasts, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_words = line_dedup._words

    @udf("string", useArrow=False)
    def count_calls(line):
        call_count.add(1)
        return line

    monkeypatch.setattr(
        line_dedup, "_words", lambda line: original_words(count_calls(line))
    )
    rng = random.Random(7)
    lines = [random_words(rng, 20) for _ in range(10)]
    lines += [lines[0], lines[0], replace_random_words(rng, lines[1], 2)]
    assert_equals_brute_force(spark, lines)
    assert call_count.value == len(lines)


def test_lines_are_extracted_once_and_only_candidates_are_fingerprinted(
    spark, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    fingerprint_counts = []
    original_lines = line_dedup._lines

    @udf("boolean", useArrow=False)
    def count_calls():
        call_count.add(1)
        return True

    def fingerprints_spy(df, features):
        fingerprint_counts.append(df.count())
        return fingerprints(df, features)

    monkeypatch.setattr(
        line_dedup,
        "_lines",
        lambda texts_df: original_lines(texts_df).filter(
            count_calls.asNondeterministic()()
        ),
    )
    monkeypatch.setattr(line_dedup, "fingerprints", fingerprints_spy)
    rng = random.Random(9)
    lines = [random_words(rng, 20) for _ in range(30)]
    lines += [lines[0], replace_random_words(rng, lines[1], 2)]
    assert_equals_brute_force(spark, lines)
    assert (call_count.value, fingerprint_counts) == (len(lines), [2])


@pytest.mark.parametrize("first", [0, 2**40])
def test_drops_singleton_keys_and_merges_keys_with_same_min_form(spark, first):
    rng, (form_a, form_b, form_c, form_d) = random.Random(10), range(first, first + 4)
    keys = [rng.randrange(-(2**63), 2**63, 2 ** (64 - HASH_BITS)) for _ in range(1000)]
    common_key = keys[0] | COMMON_FLAG
    keys_by_form = {
        form_a: keys[1:300],
        form_b: keys[200:500],
        form_c: keys[290:310],
        form_d: [common_key, *keys[500:]],
    }
    keys_df = table(
        spark,
        [(key, form_id) for form_id in keys_by_form for key in keys_by_form[form_id]],
        "key long, form long",
    )
    lines = StagedTable(
        table(
            spark, [(form_id, 600) for form_id in keys_by_form], "form long, size int"
        ),
        len(keys_by_form),
    )
    result_df = line_dedup._drop_singleton_ngrams(keys_df, lines)
    expected = [
        (form_a, form_a, 100),
        (form_a, form_b, 100),
        (form_a, form_c, 10),
        (form_b, form_b, 10),
        (form_b, form_c, 10),
    ]
    assert_same_rows(result_df.filter(col("form") != form_d), expected)
    assert_same_rows(result_df.filter(col("form") == form_d).select("times"), [(1,)])


@pytest.mark.parametrize(
    ("percent", "before", "after"), [(80, 1, 1), (60, 0, 1), (45, 0, 0)]
)
def test_ngram_weights_fit_in_32_bits_regardless_of_word_frequency(
    spark, percent, before, after
):
    rng = random.Random(8)
    weights = (*rng.choices(range(60), k=WEIGHT_SLOTS - 1), 200)
    symbols = [
        *rng.sample(line_dedup.WORD_SYMBOLS, 400),
        *[line_dedup.WORD_SYMBOLS[-1]] * 4,
    ]
    word_weights = [
        min(weights[symbol % WEIGHT_SLOTS], MAX_WORD_WEIGHT) << SYMBOL_BITS | symbol
        for symbol in (0, *symbols, 0)
    ]
    ngram_weights = [
        sum(word_weights[position - before : position + after + 1])
        for position in range(1, len(word_weights) - 1)
    ]
    phrases = tuple(ngram_weights[::2])
    weighted_df = GramKeys(percent, weights, phrases)._weighed(
        table(spark, [(symbols,)], "symbols array<int>")
    )
    assert dict(weighted_df.dtypes)["weights"] == "array<int>"
    assert weighted_df.first().weights == [
        weight + PHRASE_FLAG * (weight in phrases) for weight in ngram_weights
    ]


@pytest.mark.parametrize("blocks", range(1, 11))
def test_each_key_has_one_route_that_is_its_submask(blocks):
    for sure_bits in range(blocks):
        routes = PigeonholeKeys(blocks, sure_bits).masks_by_route
        keys = [
            key
            for route, masks in routes.items()
            for key in masks
            if key & route == route
        ]
        assert len(keys) == len(set(keys)) == comb(blocks, sure_bits)
        assert all(routes) and all(routes.values())


def test_deduplicates_boilerplate_with_varying_year_but_keeps_numeric_rows(spark):
    rows = [
        (year, f"Copyright {year} Acme. All rights reserved.\nTotal {year} 17 4")
        for year in range(1000, 3000)
    ]
    expected = [rows[0], *[(year, f"Total {year} 17 4") for year, _ in rows[1:]]]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_edit_distance_counts_numbers_as_words(spark):
    # These lines are synthetic test data.
    cases = [
        (1, "Posted on 2024-01-05 by the site admin", []),
        (2, "Posted on 2024-01-06 by the site admin", [0]),
        (3, "Posted on 2023-11-30 by the site admin", []),
        (4, "Page 1 of 9", []),
        (5, "Page 2 of 9", []),
        (6, "Page 2 of 9 pages", [0]),
    ]
    result_df = deduplicate_lines(documents(spark, cases)).select(
        "doc_id", "removed_lines"
    )
    assert_same_rows(result_df, [(doc_id, removed) for doc_id, _, removed in cases])


def test_fingerprints_match_reference_around_packed_counter_limit(spark):
    rows = [
        (n_words, [f"w{i}" for i in range(n_words)])
        for n_words in (1, 2, 3, 510, 511, 512, 513, 2000)
    ]
    result_df = fingerprints(table(spark, rows, "id int, words array<string>"), "words")
    assert_same_rows(result_df, [(n_words, simhash(words)) for n_words, words in rows])


def test_line_dedup_handles_edge_cases(spark):
    rng = random.Random(3)
    words = random_words(rng, 100_000)
    long_line = " ".join(words)
    near_duplicate = " ".join(replace_random_words(rng, words[3:], 20))
    cases = [
        (None, "Menu", "Menu", []),
        (None, "Menu", "Menu", []),
        (1, None, None, []),
        (2, "", "", []),
        (
            3,
            "All rights reserved.\n\n---\nMENU!\nall  rights reserved\r\n",
            "All rights reserved.\n\n---\n",
            [3, 4],
        ),
        (4, "All rights reserved.", "", [0]),
        (5, "Été\n---\nété", "Été\n---", [2]),
        (5, "Été\n---\nété", "Été\n---", [2]),
        (6, long_line, long_line, []),
        (7, f"own\n{near_duplicate}", "own", [1]),
        (8, "again\n" * 20_000, "again\n", list(range(1, 20_000))),
    ]
    result_df = deduplicate_lines(
        with_conflicting_columns(documents(spark, cases), "removed_lines")
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_columns_preserved(result_df)
