"""Test the count-vector R-tree, Jaccard join and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from shelftag.llm import jaccard_join, jobs
from shelftag.llm.components import connected_components
from shelftag.llm.count_tree import CountTree, is_similar
from shelftag.llm.jaccard_join import (
    find_near_duplicates,
    find_similar_pairs,
    deduplicate_by_component,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_skewed_rows,
    documents,
    edited,
    lowered,
    random_words,
    table,
    words,
)
from tests.warehouses import create_df


def shingles(text):
    tokens = words(lowered(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def min_id_per_component(ids, edges):
    component_ids = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def brute_force_clusters(rows):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [doc for doc in shingled_docs if doc[0] is not None and doc[1]], 2
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    component_ids = min_id_per_component([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingled_docs
    ]


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(0)
    points = rng.poisson(rng.random((700, 1)) * 6, (700, 12)).astype(np.int32)
    sizes = points.sum(axis=1) + rng.integers(1, 3, 700)
    candidate_mask = rng.random(700) < 0.8
    tree = CountTree(points, sizes)
    for point, size in zip(points[:60], sizes):
        expected_mask = (
            is_similar(np.minimum(points, point).sum(axis=1), size, sizes, 70)
            & candidate_mask
        )
        assert (
            sorted(tree.search(point, size, 70, candidate_mask))
            == np.flatnonzero(expected_mask).tolist()
        )


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 200) for leaf in range(100, 140)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    component_ids = min_id_per_component(set(itertools.chain(*edges)), edges)
    actual = connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect()
    assert sorted(actual) == sorted(
        (node, label) for node, label in component_ids.items() if node != label
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    members_df = find_near_duplicates(docs_df, block_bytes=50_000).members
    expected = brute_force_clusters(rows)
    assert_same_rows(members_df.collect(), expected)
    deduplicated_df = deduplicate_by_component(docs_df, members_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [(label,) for label in {row[2] for row in expected} - {None}] + [
        (None,)
    ] * 3
    assert_same_rows(deduplicated_df.select("doc_id").collect(), expected_ids)


def test_duplicate_rows_map_to_one_node_across_blocks(spark):
    rows = make_skewed_rows()
    members_df = find_near_duplicates(
        documents(spark, rows), block_bytes=20_000
    ).members
    assert_same_rows(members_df.collect(), brute_force_clusters(rows))


def test_skewed_key_is_reduced_before_shuffle_and_other_columns_break_ties(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(1, "same", f"source {i:03}") for i in range(500)] + [
        (1, "less", "z"),
        (2, "same", "z"),
    ]
    members_df = create_df(
        spark, "doc_id bigint, component_id bigint", [(row[0], 1) for row in rows]
    )
    result_df = deduplicate_by_component(
        documents(spark, rows, "doc_id bigint, text string, origin string"), members_df
    )
    assert [row[:3] for row in result_df.collect()] == [(1, "same", "source 499")]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[1]
    )
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("row_number(), 1, Partial")
    )


def make_near_duplicate_chains():
    rng = random.Random(2)
    original = random_words(rng, 100)
    variants = [edited(rng, original, 5) for _ in range(40)]
    texts = [edited(rng, original, rng.randint(1, 6)) for _ in range(200)] + [
        original
    ] * 50
    texts += [edited(rng, variant, 1) for variant in variants * 2]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_clusters_spanning_many_tiles_match_brute_force(spark):
    rows = make_near_duplicate_chains()
    members_df, edges_df = find_near_duplicates(
        documents(spark, rows), tile_weight=6_000
    )
    assert_same_rows(members_df.collect(), brute_force_clusters(rows))
    for edge in edges_df.collect():
        left = shingles(rows[edge.doc_id][1])
        right = shingles(rows[edge.other_id][1])
        assert (
            edge.similarity == pytest.approx(len(left & right) / len(left | right))
            and edge.similarity >= 0.75
        )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_near_duplicate_chains(), []],
    ids=["awkward", "split cells", "empty"],
)
def test_similar_pairs_and_link_counts_match_brute_force(spark, rows):
    shingled_docs = [(doc_id, frozenset(shingles(text))) for doc_id, text in rows]
    ids_by_ngrams = {}
    for doc_id, ngrams in shingled_docs:
        if doc_id is not None and ngrams:
            ids_by_ngrams.setdefault(ngrams, []).append(doc_id)
    expected_pairs = []
    n_links = {ngrams: len(ids) - 1 for ngrams, ids in ids_by_ngrams.items()}
    for left, right in itertools.combinations(ids_by_ngrams, 2):
        overlap = len(left & right)
        if (similarity := overlap / (len(left) + len(right) - overlap)) >= 0.75:
            expected_pairs.append(
                (
                    *sorted([min(ids_by_ngrams[left]), min(ids_by_ngrams[right])]),
                    similarity,
                )
            )
            n_links[left] += len(ids_by_ngrams[right])
            n_links[right] += len(ids_by_ngrams[left])
    expected = [
        (doc_id, len(ngrams), doc_id, 0)
        for doc_id, ngrams in shingled_docs
        if doc_id is None or not ngrams
    ]
    expected += [
        (doc_id, len(ngrams), min(ids), n_links[ngrams])
        for ngrams, ids in ids_by_ngrams.items()
        for doc_id in ids
    ]
    members_df, pairs_df = find_similar_pairs(documents(spark, rows), tile_weight=6_000)
    assert_same_rows(members_df.collect(), expected)
    assert_same_rows(pairs_df.collect(), expected_pairs)
    assert bool(expected_pairs) == bool(rows)


def make_templated_pages(n_pages, min_unique_words):
    rng = random.Random(n_pages)
    template = random_words(random.Random(0), 160)
    suffixes = (
        [f"{page}-{i}" for i in range(rng.randint(min_unique_words, 52))]
        for page in range(n_pages)
    )
    return [(page, " ".join(template + suffix)) for page, suffix in enumerate(suffixes)]


def test_templated_pages_cluster_correctly_with_near_linear_tile_assignments(
    spark, monkeypatch
):
    original_join_tiles = jaccard_join._join_tiles
    assignment_counts = []

    def join_tiles_spy(assignments_df, *args):
        assignment_counts[-1] += assignments_df.count()
        return original_join_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    for rows in (
        make_templated_pages(200, 27),
        make_templated_pages(200, 15),
        make_templated_pages(400, 15),
    ):
        assignment_counts.append(0)
        members_df = find_near_duplicates(
            documents(spark, rows), tile_weight=6_000
        ).members
        assert_same_rows(members_df.collect(), brute_force_clusters(rows))
    assert (
        assignment_counts[0] == 0
        and 0 < assignment_counts[1] < 200
        and assignment_counts[2] < 2.4 * assignment_counts[1]
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B C D E F G h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    members_df = find_near_duplicates(documents(spark, rows)).members
    assert sorted(members_df.collect()) == [(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4)]


def test_empty_input_returns_no_rows(spark):
    assert [df.collect() for df in find_near_duplicates(documents(spark, []))] == [
        [],
        [],
    ]


def test_job_matches_brute_force(spark, medium):
    expected = brute_force_clusters(table(medium, "documents", "doc_id", "text"))
    assert_same_rows(jobs.group_near_duplicates(spark, medium).collect(), expected)
