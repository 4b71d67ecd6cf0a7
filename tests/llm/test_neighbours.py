from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.collision_index import CollisionIndex
from tallyhouse.llm.jobs import embedding_neighbours
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.tables import read_corpus_table
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(neighbours_df, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate ranks and scores, and return recall@k against exact search. IDs are row indices into `vectors`."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in neighbours_df.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, rows in neighbours_by_query.items():
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        dot_products[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [dot_products[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-dot_products, kind="stable")[:k])
        )
    return hits / k / len(neighbours_by_query)


def test_recall_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall(
            embedding_neighbours(spark, data_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    norms = rng.lognormal(0, 0.7, (900, 1))
    vectors = (rng.normal(size=(900, 16)) * norms).astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=10, block_rows=200
    )
    assert recall(result_df, vectors, range(0, 900, 2), 10) >= 0.95


def test_index_verifies_few_candidates_for_well_separated_clusters():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + 0.3 * rng.normal(
        size=(4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result = CollisionIndex(vectors, 0.05).search(
        vectors[:1], 20, own_rows=np.array([0])
    )
    assert (
        len(result.rows) == 20
        and set(result.rows) <= set(range(1, 40))
        and result.verified < 100
    )


def test_nearest_neighbours_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    rows += [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-4.0, 0.0]),
        (1, [7.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, SCHEMA), "rank")
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -4.0),
    ]
