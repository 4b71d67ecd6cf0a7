"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from tallyhouse.sources.files import SharedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 200_000

# Scratch folders created by the running `frees_scratch` function, as (parent, name) pairs.
_created_folders: ContextVar[list[tuple[SharedFolder, str]]] = ContextVar("made")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    root = SharedFolder(spark, get_checkpoint_root(spark))
    name = f"tallyhouse-{uuid.uuid4().hex}"
    path = root.create_temporary(name)
    _created_folders.get([]).append((root, name))
    return path


def frees_scratch(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that takes a SparkSession or DataFrame to clean up its temporary files.

    Shuffle files are deleted as soon as the step that wrote them has stored its result. When the function returns,
    the scratch folders that it created are removed, except those that the returned DataFrame reads.
    """

    @wraps(work)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark_args = (
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, (DataFrame, SparkSession))
        )
        spark = next(
            arg.sparkSession if isinstance(arg, DataFrame) else arg
            for arg in spark_args
        )
        scratch_folders = []
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        token = _created_folders.set(scratch_folders)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            result_df = work(*args, **kwargs)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
            _created_folders.reset(token)
        names_in_use = {
            part for file in result_df.inputFiles() for part in file.split("/")
        }
        for root, name in scratch_folders:
            if name in names_in_use:
                _created_folders.get([]).append((root, name))
            else:
                root.remove(name)
        return result_df

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a scratch folder and reading it back.

    Unlike an RDD checkpoint, Parquet allows column pruning on later reads and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, and add a broadcast hint if it has at most `BROADCAST_ROWS` rows.

    Adaptive query execution makes the same choice, but only after it has already shuffled the large side.
    """
    materialized_df, row_count = materialize_with_count(df)
    return (
        broadcast(materialized_df) if row_count <= BROADCAST_ROWS else materialized_df
    )
