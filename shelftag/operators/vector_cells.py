"""Hierarchical spherical k-means over word vectors: the vocabulary is clustered into regions, each region into cells.

Both levels are fitted in Spark, with one task per tree node running on a bounded sample. Samples are never collected
to the driver. Only the centroids are, and they hold at most about :data:`MAX_CENTRE_NUMBERS` values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import matrix_to_lists, lists_to_matrix
from shelftag.functions.draws import random_uniform
from shelftag.functions.wide import number_array
from shelftag.sizing import task_count

# The cell count is CELLS_PER_ROOT * sqrt(vocabulary size), capped so that the centroids fit in 64 MB.
CELLS_PER_ROOT = 12
MAX_CENTRE_NUMBERS = 1 << 23
# Cap the children per node and sample about 32 words per child, so a task holds at most about 32,768 words.
MAX_CHILDREN = 1_024
SAMPLED_WORDS_PER_CHILD = 32

_K_MEANS_ITERATIONS = 8
_MAX_COSINES_PER_CHUNK = 1 << 21
_CHILDREN_SCHEMA = "node int, child int, centre array<double>, share double"


@dataclass(frozen=True)
class CellTree:
    """The centroids of both levels. Region ``r`` contains the cells from ``firsts[r]`` up to ``firsts[r + 1]``.

    A word is assigned to the nearest cell of its nearest region. ``sizes`` is the estimated word count per cell.
    """

    regions: np.ndarray
    cells: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, words: DataFrame, min_cluster_size: int, seed: int) -> "CellTree":
        """Fit the tree on a non-empty DataFrame with a unique ``word`` and a non-zero ``vector`` per row.

        Undersized cells are dropped, so each has at least ``min_cluster_size`` words, or all if there are fewer.
        """
        n_words, dim = words.selectExpr("count(*)", "max(size(vector))").first()
        n_cells = max(
            min(CELLS_PER_ROOT * math.isqrt(n_words), MAX_CENTRE_NUMBERS // dim), 1
        )
        root = words.withColumn("node", F.lit(0))
        top_level = _split_nodes(
            root, np.array([n_words]), 2 * math.isqrt(n_cells), min_cluster_size, seed
        )
        regions = lists_to_matrix(top_level["centre"])

        def assign_region(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centroids(to_unit_matrix(vectors), regions), pa.int32()
            )

        assigned = words.withColumn(
            "node", F.arrow_udf(assign_region, "int").asNondeterministic()("vector")
        )
        nodes, counts = assigned.groupBy("node").count().toArrow().columns
        region_sizes = np.bincount(nodes, counts, len(regions))
        leaves = _split_nodes(
            assigned, region_sizes, n_cells, min_cluster_size, seed + 1
        )
        parents = leaves["node"].to_numpy()
        non_empty, offsets = np.unique(parents, return_index=True)
        sizes = leaves["share"].to_numpy() * region_sizes[parents]
        return cls(
            regions[non_empty],
            lists_to_matrix(leaves["centre"]),
            np.append(offsets, len(parents)),
            sizes,
        )

    def region_of(self, cell_ids: np.ndarray) -> np.ndarray:
        """Return the region index of each cell."""
        return (np.searchsorted(self.firsts, cell_ids, side="right") - 1).astype(
            np.int32
        )

    def nearby(
        self, unit_vectors: np.ndarray, beam_width: int, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (row, cell) pairs for the ``n_probes`` nearest cells in a row's ``beam_width`` nearest regions.

        A row's assigned cell is always included.
        """
        rows, cells, offset = [], [], 0
        for cell_ids, cosines in self._descend(unit_vectors, beam_width):
            nearest = np.argpartition(
                -cosines, min(n_probes, cosines.shape[1]) - 1, axis=1
            )[:, :n_probes]
            probed = np.sort(np.take_along_axis(cell_ids, nearest, axis=1))
            rows.append(offset + np.nonzero(probed >= 0)[0])
            cells.append(probed[probed >= 0])
            offset += len(probed)
        return np.concatenate(rows), np.concatenate(cells)

    def width_for(
        self, unit_vectors: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> tuple[int, int]:
        """Return the beam width and probe count at which a fraction ``recall`` of rows probe their neighbour's cell.

        A third of the allowed misses is budgeted to the beam width.
        """
        _, targets = self.nearby(neighbours, 1, 1)
        scores = unit_vectors @ self.regions.T
        ranks = (
            scores
            >= np.take_along_axis(scores, self.region_of(targets)[:, None], axis=1)
        ).sum(axis=1)
        beam_width = int(np.quantile(ranks, (2 + recall) / 3, method="higher"))
        cell_ranks = []
        for cell_ids, cosines in self._descend(unit_vectors, beam_width):
            is_target = cell_ids == targets[len(cell_ranks) :][: len(cell_ids), None]
            cell_ranks.extend(
                (
                    cosines
                    >= cosines.max(axis=1, where=is_target, initial=-np.inf)[:, None]
                ).sum(axis=1)
            )
        return beam_width, int(np.quantile(cell_ranks, recall, method="higher"))

    def _descend(
        self, unit_vectors: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per chunk of rows, the cell ids of their nearest regions (padded with -1) and the cosines to them."""
        max_cells = np.diff(self.firsts).max()
        for chunk in _chunk_rows(
            unit_vectors, max(beam_width * max_cells, len(self.regions))
        ):
            nearest = np.argsort(-chunk @ self.regions.T, axis=1, kind="stable")[
                :, :beam_width
            ].ravel()
            ids = np.full((len(nearest), max_cells), -1, np.int32)
            cosines = np.full((len(nearest), max_cells), -np.inf)
            order = np.argsort(nearest)
            regions, starts = np.unique(nearest[order], return_index=True)
            for first, end, slots in zip(
                self.firsts[regions],
                self.firsts[regions + 1],
                np.split(order, starts[1:]),
            ):
                ids[slots, : end - first] = np.arange(first, end)
                cosines[slots, : end - first] = (
                    chunk[slots // beam_width] @ self.cells[first:end].T
                )
            cosines[
                np.arange(0, len(nearest), beam_width),
                cosines[::beam_width].argmax(axis=1),
            ] = np.inf
            yield ids.reshape(len(chunk), -1), cosines.reshape(len(chunk), -1)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors to a matrix with L2-normalised rows."""
    matrix = lists_to_matrix(vectors)
    # Scale first so that squaring very large or very small values does not overflow or underflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_nodes(
    words: DataFrame,
    sizes: np.ndarray,
    n_children: int,
    min_cluster_size: int,
    seed: int,
) -> pa.Table:
    """Cluster each ``node`` and return its children in order, allocating ``n_children`` in proportion to ``sizes``."""
    child_counts = (
        (n_children * sizes / sizes.sum()).round().clip(1, MAX_CHILDREN).astype(int)
    )
    sample_fractions = SAMPLED_WORDS_PER_CHILD * child_counts / sizes.clip(min=1)
    sample = words.filter(
        f"{random_uniform(seed, 'cells', 'word')} < {number_array(sample_fractions)}[node]"
    )

    def cluster_node(group: pa.Table) -> pa.Table:
        node = group["node"][0]
        unit_vectors = to_unit_matrix(group.sort_by("word")["vector"])
        centroids = _k_means(
            unit_vectors, child_counts[node.as_py()], min_cluster_size, seed
        )
        cluster_sizes = np.bincount(
            _nearest_centroids(unit_vectors, centroids), minlength=len(centroids)
        )
        id_columns = {
            "node": pa.repeat(node, len(centroids)),
            "child": np.arange(len(centroids), dtype=np.int32),
        }
        return pa.table(
            {
                **id_columns,
                "centre": matrix_to_lists(centroids),
                "share": cluster_sizes / len(unit_vectors),
            }
        )

    by_node = sample.repartition(
        min(len(sizes), task_count(words.sparkSession)), "node"
    ).groupBy("node")
    return (
        by_node.applyInArrow(cluster_node, _CHILDREN_SCHEMA)
        .toArrow()
        .sort_by([("node", "ascending"), ("child", "ascending")])
    )


def _k_means(
    unit_vectors: np.ndarray, k: int, min_cluster_size: int, seed: int
) -> np.ndarray:
    distinct = np.unique(unit_vectors.round(9), axis=0)
    centroids = distinct[
        np.random.default_rng(seed).permutation(len(distinct))[
            : min(k, len(unit_vectors) // min_cluster_size + 1)
        ]
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = centroids / 2
        np.add.at(sums, _nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cluster_sizes = np.bincount(
        _nearest_centroids(unit_vectors, centroids), minlength=len(centroids)
    )
    return (
        centroids[cluster_sizes >= min_cluster_size]
        if cluster_sizes.max() >= min_cluster_size
        else centroids[:1]
    )


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in _chunk_rows(unit_vectors, len(centroids))
        ]
    )


def _chunk_rows(unit_vectors: np.ndarray, cosines_per_row: int) -> list[np.ndarray]:
    chunk_size = max(_MAX_COSINES_PER_CHUNK // cosines_per_row, 1)
    return np.split(unit_vectors, range(chunk_size, len(unit_vectors), chunk_size))
