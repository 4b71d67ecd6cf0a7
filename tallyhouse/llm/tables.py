"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import SharedFolder

REPARTITION_BYTES_RANGE = range(2**22, 2**27)
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema.

    A small corpus is often a single row group, which only one task can read, so it is repartitioned across all cores.
    """
    folder = SharedFolder(spark, data_dir)
    df = spark.read.schema(SCHEMAS[name]).parquet(folder.child(f"{name}.parquet"))
    if (
        name == "documents"
        and len(df.inputFiles()) == 1
        and folder.size(f"{name}.parquet") in REPARTITION_BYTES_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
