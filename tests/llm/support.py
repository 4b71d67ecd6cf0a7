"""Small synthetic corpora and brute-force reference helpers for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tables import SCHEMAS

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc key form size count label score spans first place owner length component tile words a.b".split()


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of `words` with `count` randomly chosen words replaced."""
    result = list(words)
    for position in rng.sample(range(len(words)), count):
        result[position] = random_words(rng, 1)[0]
    return result


def table(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(3)


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and that, of the conflicting columns, exactly those in `overwritten` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == [
        name for name in CONFLICTING_COLUMNS if name in overwritten
    ]


def write_corpus(output_dir: Path, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
