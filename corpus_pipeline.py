"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. All stages but the last
return only the `documents` columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import default_tokenizer_path
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import frees_scratch, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression-based quality classifier trained on the labelled documents in `sf_dir`.

    Documents with null or blank text are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return (
        score_quality(docs.select(DOCUMENT_COLUMNS), model)
        .filter(col("predicted") == 1)
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and drop documents that become blank.

    `n_chars` is recomputed for modified text. Documents with no removed lines, including null or empty ones,
    pass through unchanged.
    """
    deduped_df = deduplicate_lines(docs.select(DOCUMENT_COLUMNS))
    has_removed_lines = size("removed_lines") > 0
    filtered_df = deduped_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
    n_chars = when(has_removed_lines, length("text").cast("long")).otherwise(
        col("n_chars")
    )
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Documents with no words or a null ID are not clustered and are all kept.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, percent=80
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Documents with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    hits_df = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return hits_df.filter(col("n_hit") == 0).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating null text as empty, and pack the chunks into 1024-token sequences."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder of corpus tables")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(args.master), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
