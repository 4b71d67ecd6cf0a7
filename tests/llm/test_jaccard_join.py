import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles_by_id(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        }
    return shingle_sets


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = shingles_by_id(rows, shingle_size)
    pairs = combinations(shingle_sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(seed):
    """Generate near duplicates around the threshold, a chain of edits, exact duplicates and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for n_words, cluster_size in ((120, 150), (60, 30), (400, 10)):
        base = random_words(rng, n_words)
        texts += [
            replace_random_words(rng, base, rng.randint(0, n_words // 25))
            for _ in range(cluster_size)
        ]
    texts.append(random_words(rng, 100))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    passage = random_words(rng, 70)
    texts += [passage + random_words(rng, rng.randint(1, 40)) for _ in range(60)]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_components_match_brute_force(spark):
    rows = generate_near_duplicates(1)
    assert_same_rows(
        jaccard_components(documents(spark, rows), 4, 85), brute_force(rows, 4, 85)
    )


def test_splitting_large_cells_preserves_components(spark, without_broadcasts):
    rows = generate_near_duplicates(2)
    assert_same_rows(
        jaccard_components(documents(spark, rows), chunk_weight=25_000),
        brute_force(rows, 5, 80),
    )


def test_pairs_include_all_similar_representatives_and_each_exact_duplicate_once(spark):
    rows = generate_near_duplicates(5)
    shingle_sets = shingles_by_id(sorted(rows), 5)
    representatives = {}
    membership = [
        (representatives.setdefault(frozenset(shingles), doc_id), doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]
    pairs = [
        (a, b)
        for a, b in [*membership, *combinations(representatives.values(), 2)]
        if a != b
    ]
    scored_pairs = [
        (
            b,
            a,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    expected = [pair for pair in scored_pairs if 100 * pair[2] >= 80 * pair[3]]
    assert_same_rows(
        jaccard_pairs(documents(spark, rows), chunk_weight=50_000), expected
    )
    assert len(expected) > len(rows) > len(representatives)


def test_pairs_handle_edge_cases(spark):
    long_doc = random_words(random.Random(6), 90_000)
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "A b"),
        (5, "a B"),
        (5, "a B"),
        (None, "a b"),
    ]
    rows += [
        (6, " ".join(long_doc)),
        (7, " ".join(long_doc[10:])),
        (7, " ".join(long_doc[20:])),
    ]
    result_df = jaccard_pairs(
        with_conflicting_columns(documents(spark, rows), "other_id")
    )
    assert_same_rows(
        result_df, [(5, 4, 1, 1), (7, 6, 89_986, 89_996), (7, 6, 89_976, 89_996)]
    )
    assert jaccard_pairs(documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    other_words = [f"v{i}" for i in range(20)]
    rows = enumerate(map(" ".join, [words, words[:17], other_words, other_words[:16]]))
    result_df = jaccard_components(documents(spark, rows), 1, 85)
    assert collect_sorted_rows(result_df) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_components_handle_edge_cases(spark):
    rng = random.Random(3)
    long_doc = random_words(rng, 90_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (5, "a\tB "),
        (6, "É"),
        (7, "é"),
        (None, "a b"),
    ]
    rows += [
        (8, " ".join(long_doc)),
        (9, " ".join(replace_random_words(rng, long_doc, 100))),
        (10, "É"),
        (10, "x"),
        (11, "x"),
    ]
    result_df = jaccard_components(
        with_conflicting_columns(documents(spark, rows), "component_id")
    )
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (None, 1, None),
    ]
    assert_same_rows(
        result_df,
        [*expected, (8, 89_996, 8), (9, 89_996, 8), (10, 1, 6), (10, 1, 6), (11, 1, 6)],
    )


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "is_first").select(
        "text", "`a.b`", "doc_id", "is_first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), percent=0)


def test_count_tree_candidates_match_brute_force():
    rng = np.random.default_rng(4)
    bases = [rng.integers(0, 2**63, size, np.uint64) for size in (5, 40, 45, 300, 300)]
    hash_sets = [
        base[rng.random(len(base)) < 0.93] for base in bases for _ in range(60)
    ]
    counts = np.stack([count_vector(hashes) for hashes in hash_sets])
    sizes = np.array([len(hashes) for hashes in hash_sets])
    tiles = rng.integers(0, 2, len(hash_sets))
    components = np.maximum(rng.integers(-100, 200, len(hash_sets)), 0)
    expected = [
        (a, b)
        for a, b in combinations(range(len(hash_sets)), 2)
        if tiles[a] == tiles[b] and components[a] != components[b]
        if meets_jaccard_threshold(
            int(np.minimum(counts[a], counts[b]).sum()), sizes[a], sizes[b], 85
        )
    ]
    batches = CountTree(counts, sizes, tiles, components).surviving_pairs(85)
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )
    assert 0 < len(expected) < len(hash_sets) ** 2 / 20
