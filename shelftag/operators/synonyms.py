"""Nearest neighbour search over word vectors by cosine similarity.

Neither the exact nor the approximate search broadcasts the vocabulary or materialises a row per word pair.
Queries and candidates are partitioned into blocks of bounded size. Each task multiplies a query block by a
candidate block and emits only the top few candidates per query.
"""

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import list_sizes
from shelftag.functions.draws import SEED, draw, random_int
from shelftag.functions.wide import number_array
from shelftag.operators.grouping import top_n_per_group
from shelftag.operators.vector_cells import CellTree, to_unit_matrix
from shelftag.scratch import checkpoint
from shelftag.sizing import task_count

log = logging.getLogger(__name__)

SYNONYMS_PER_WORD = 3
MIN_BLOCK_WORDS = 2_048
MAX_BLOCK_WORDS = 32_768
QUERY_BATCH_SIZE = 256

# Sample size for tuning the approximate search. The sampled words and their neighbours are collected to the driver.
RECALL_SAMPLE_WORDS = 1_024
TARGET_RECALL = 0.97

_PROBES_SCHEMA = "array<struct<region: int, cells: array<int>>>"
_RESULT_COLUMNS = ["word", "position", "synonym", "similarity"]


def nearest_words(
    vectors: DataFrame, words: DataFrame | None = None, k: int = SYNONYMS_PER_WORD
) -> DataFrame:
    """Return each word's exact ``k`` nearest neighbours as ``word``, ``position``, ``synonym`` and ``similarity``.

    Every word with a non-zero vector is queried, or only those in ``words``, which must be distinct. A word
    is never its own neighbour. Similarities equal to nine decimal places are ordered by the synonym's code points.
    """
    vocab = _drop_zero_vectors(vectors)
    vocab_size = vocab.count()
    if words is None:
        return _brute_force_search(vocab, vocab, vocab_size, vocab_size, k).select(
            _RESULT_COLUMNS
        )
    queries = vocab.join(words, "word", "left_semi")
    return _brute_force_search(
        queries, vocab, min(words.count(), vocab_size), vocab_size, k
    ).select(_RESULT_COLUMNS)


def with_self_synonym_fallback(neighbours: DataFrame, words: DataFrame) -> DataFrame:
    """Return the neighbours of ``words``, using the word itself as the synonym when it has none."""
    return words.join(neighbours, "word", "left").selectExpr(
        "word",
        "coalesce(position, 1) AS position",
        "coalesce(synonym, word) AS synonym",
        "similarity",
    )


def approximate_nearest_words(
    vectors: DataFrame,
    k: int = SYNONYMS_PER_WORD,
    recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Like :func:`nearest_words`, but compare each word only with the words in its nearest cells.

    The vocabulary is clustered into regions, and each region into small cells (see :class:`CellTree`). A query probes
    cells in its nearest regions only, and is replicated once per probed region. An exact search on a sample of
    :data:`RECALL_SAMPLE_WORDS` words determines how many regions and cells to probe to reach ``recall``. The same
    algorithm is used at every vocabulary size. Similarities are rounded to nine decimal places, so they never
    increase with ``position``.
    """
    vocab = _drop_zero_vectors(vectors)
    vocab_size = vocab.count()
    if vocab_size < 2:
        return nearest_words(vocab, k=k)
    # Among words with identical vectors, only the first k + 1 can be returned as neighbours.
    candidates = checkpoint(
        top_n_per_group(vocab, ["vector"], ["word"], k + 1).drop("position")
    )
    tree = CellTree.fit(candidates, k + 1, seed)
    sample, true_neighbours = _sample_neighbour_pairs(candidates, vocab_size, k, seed)
    beam_width, n_probes = tree.width_for(sample, true_neighbours, recall)

    def with_probes(df: DataFrame, *probe_params: int) -> DataFrame:
        def find_probes(column: pa.Array) -> pa.Array:
            return _find_probe_cells(tree, to_unit_matrix(column), *probe_params)

        return df.select(
            "word",
            "vector",
            F.inline_outer(F.arrow_udf(find_probes, _PROBES_SCHEMA)("vector")),
        )

    scan_fraction = tree.sizes[tree.nearby(sample, beam_width, n_probes)[1]].sum() / (
        len(sample) * vocab_size
    )
    message = "A word visits %d of %d cells in up to %d of %d regions; the share of pairs compared is about %.3f"
    log.info(
        message, n_probes, len(tree.cells), beam_width, len(tree.regions), scan_fraction
    )
    sizes = np.add.reduceat(tree.sizes, tree.firsts[:-1])
    hits = np.bincount(
        _find_probe_cells(tree, sample, beam_width, n_probes).flatten().field("region"),
        minlength=len(sizes),
    )
    # For regions that the sample rarely probes, assume the average number of queries per candidate.
    query_counts = (
        np.maximum(hits, hits.sum() * sizes / sizes.sum()) * vocab_size / len(sample)
    )
    top_k = _search_regions(
        with_probes(vocab, beam_width, n_probes),
        with_probes(candidates, 1, 1),
        query_counts,
        sizes,
        k,
    )
    return top_k.withColumn("similarity", F.col("rounded")).select(_RESULT_COLUMNS)


def _sample_neighbour_pairs(
    words: DataFrame, n_words: int, k: int, seed: int
) -> list[np.ndarray]:
    """Return the unit vectors of sampled words and of their exact neighbours, with one row per pair."""
    sample = checkpoint(
        words.orderBy(F.expr(draw(seed, "trial", "word"))).limit(RECALL_SAMPLE_WORDS)
    )
    pairs = _brute_force_search(sample, words, RECALL_SAMPLE_WORDS, n_words, k)
    pairs = pairs.join(sample, "word").join(words.toDF("synonym", "other"), "synonym")
    return [
        to_unit_matrix(column)
        for column in pairs.select("vector", "other").toArrow().columns
    ]


def _find_probe_cells(
    tree: CellTree, unit_vectors: np.ndarray, beam_width: int, n_probes: int
) -> pa.Array:
    """Return each vector's nearest cells, grouped by region."""
    row_indices, cells = tree.nearby(unit_vectors, beam_width, n_probes)
    regions = tree.region_of(cells)
    offsets = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(regions, prepend=-1)
    )
    cells_by_region = pa.ListArray.from_arrays(np.append(offsets, len(cells)), cells)
    probes = pa.StructArray.from_arrays(
        [regions[offsets], cells_by_region], ["region", "cells"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[offsets], np.arange(len(unit_vectors) + 1)), probes
    )


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("word", "vector").filter(
        "exists(vector, number -> number <> 0)"
    )


def _brute_force_search(
    queries: DataFrame, candidates: DataFrame, n_queries: int, n_candidates: int, k: int
) -> DataFrame:
    queries, candidates = (
        df.selectExpr("*", "0 AS region", "array(0) AS cells")
        for df in (queries, candidates)
    )
    return _search_regions(
        queries, candidates, np.array([n_queries]), np.array([n_candidates]), k
    )


def _search_regions(
    queries: DataFrame,
    candidates: DataFrame,
    query_counts: np.ndarray,
    candidate_counts: np.ndarray,
    k: int,
) -> DataFrame:
    """Compare queries and candidates that share ``cells``, sizing blocks from estimated counts per ``region``."""
    n_tasks = task_count(queries.sparkSession)
    n_comparisons = query_counts.astype(float) @ candidate_counts
    block_size = np.clip(
        math.sqrt(n_comparisons / n_tasks), MIN_BLOCK_WORDS, MAX_BLOCK_WORDS
    )
    n_query_blocks, n_candidate_blocks = (
        f"{number_array((counts // block_size + 1).astype(int), 'bigint')}[region]"
        for counts in (query_counts, candidate_counts)
    )
    queries = queries.selectExpr(
        "*",
        "true AS is_query",
        f"{random_int(n_query_blocks, SEED, 'block', 'word')} AS query_block",
        f"explode(sequence(0, {n_candidate_blocks} - 1)) AS candidate_block",
    )
    candidates = candidates.selectExpr(
        "*",
        "false AS is_query",
        f"explode(sequence(0, {n_query_blocks} - 1)) AS query_block",
        f"{random_int(n_candidate_blocks, SEED, 'block', 'word')} AS candidate_block",
    )
    block_keys = ("region", "query_block", "candidate_block")
    block_top_k = (
        queries.unionByName(candidates)
        .repartition(n_tasks, *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(
            lambda block: _top_k_in_block(block, k),
            "word string, synonym string, similarity double, rounded double",
        )
    )
    return top_n_per_group(block_top_k, ["word"], [F.desc("rounded"), "synonym"], k)


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    queries = block.filter(block["is_query"])
    candidates = block.filter(pc.invert(block["is_query"])).sort_by("word")
    # Keep k + 1 results because a word may match itself.
    top_ids = np.zeros((len(queries), k + 1), int)
    top_scores = np.full((len(queries), k + 1), -np.inf)
    if len(queries) and len(candidates):
        query_vectors = to_unit_matrix(queries["vector"])
        candidate_vectors = to_unit_matrix(candidates["vector"])
        queries_by_cell = _group_rows_by_cell(queries)
        for cell, candidate_ids in _group_rows_by_cell(candidates).items():
            cell_vectors = candidate_vectors[candidate_ids]
            query_ids = queries_by_cell.get(cell, ())
            for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
                batch = query_ids[start : start + QUERY_BATCH_SIZE]
                scores = query_vectors[batch] @ cell_vectors.T
                top_ids[batch], top_scores[batch] = _merge_top_k(
                    top_ids[batch], top_scores[batch], candidate_ids, scores
                )
    has_match = np.isfinite(top_scores)
    pairs = pa.table(
        {
            "word": queries["word"].take(has_match.nonzero()[0]),
            "synonym": candidates["word"].take(top_ids[has_match]),
            "similarity": top_scores[has_match],
            "rounded": top_scores[has_match].round(9),
        }
    )
    return pairs.filter(pc.not_equal(pairs["word"], pairs["synonym"]))


def _group_rows_by_cell(table: pa.Table) -> dict[int, np.ndarray]:
    cells = pc.list_flatten(table["cells"]).to_numpy()
    order = cells.argsort(kind="stable")
    cell_ids, offsets = np.unique(cells[order], return_index=True)
    return dict(
        zip(
            cell_ids,
            np.split(
                np.arange(len(table)).repeat(list_sizes(table["cells"]))[order],
                offsets[1:],
            ),
        )
    )


def _merge_top_k(
    top_ids: np.ndarray, top_scores: np.ndarray, new_ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Merge the candidates ``new_ids`` into each query's running top k, returning the updated ids and scores."""
    columns = _top_k_columns(scores.round(9), min(top_ids.shape[1], len(new_ids)))
    merged = np.hstack([top_ids, new_ids[columns]]), np.hstack(
        [top_scores, np.take_along_axis(scores, columns, axis=1)]
    )
    top_columns = np.argsort(-merged[1].round(9), axis=1, kind="stable")[
        :, : top_ids.shape[1]
    ]
    return [np.take_along_axis(values, top_columns, axis=1) for values in merged]


def _top_k_columns(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest values, lowest index first on ties. Mutates ``values``."""
    columns = []
    for _ in range(k):
        columns.append(values.argmax(axis=1))
        values[np.arange(len(values)), columns[-1]] = -np.inf
    return np.stack(columns, axis=1)
