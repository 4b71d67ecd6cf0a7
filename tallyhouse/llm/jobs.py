"""Job entry points that take `(spark, data_dir)`, run an operator on a corpus table and return compact audit output."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnotnull,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pseudonyms import pseudonymise
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.secret_scan import BASE_KINDS, scan_secrets
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.warc import (
    normalise_archives,
    read_archives,
    read_index,
    resolve_revisits,
    write_archives,
)
from tallyhouse.llm.warc_records import CorruptArchiveError
from tallyhouse.sources.scratch import create_scratch_folder

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tallyhouse.pseudonym.secret"
DEMO_KEY = "public key for trial runs"


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, percent
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans, excluding the `held_out` 25% from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for candidate credentials, treating each document as a repository and its source as the owner.

    `spans` lists all findings as kind:start:end, and `base_sha256` hashes the findings whose kinds are always
    reported. `n_live` counts findings unique to one owner, and `n_example` counts those shared by many owners.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *[
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training without the labels of the `held_out` 20%."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter(_assign_fold(5) != 0))
    )
    return scored_df.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        "predicted",
        "size_difference",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, and return the text and the PII spans.

    The key is read from the session config `spark.tallyhouse.pseudonym.secret`. If it is unset, the job warns and
    falls back to a publicly known demo key, so anyone can recover the original values.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymised_df = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), (key or DEMO_KEY).encode()
    )
    text = when(isnotnull("text"), col("pseudonymised"))
    return pseudonymised_df.select(
        "doc_id", text.alias("text"), size("pii").cast("long").alias("n_pii"), "pii"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each chunk's position and a checksum of its token ids."""
    packed_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_path(),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    deduped_df = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_step: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` nearest other vectors by inner product for each vector whose id is a multiple of `query_step`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item ids."""
    contamination_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read the records back through their indexes.

    The seekable archives are written to the new directory `archive_dir`, or to a temporary one if it is omitted.
    """
    scratch_dir = create_scratch_folder(spark)
    streams_dir = f"{scratch_dir}/streams"
    seekable_dir = archive_dir or f"{scratch_dir}/seekable"
    write_archives(read_corpus_table(spark, data_dir, "pages"), streams_dir)
    if (
        failure := normalise_archives(spark, streams_dir, seekable_dir)
        .filter(isnotnull("error"))
        .first()
    ):
        raise CorruptArchiveError(f"{failure.source}: {failure.error}")
    return resolve_revisits(
        read_archives(read_index(spark, seekable_dir), seekable_dir)
    )


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
