"""Exact Jaccard similarity join on word shingles, using R-trees of count vectors.

A single tree over the corpus would not fit on one machine, so the shingle sets are first partitioned into
bounded-size *tiles* without losing any similar pair:

1. Count shingle frequencies across the corpus and prune sets with too many unique shingles to match anything.
   Deduplicate identical sets, keeping the smallest id.
2. Apply prefix filtering. With shingles ordered rarest first, similar sets share a shingle in their *prefixes*,
   and can overlap only from the first shared shingle onward. This bounds the size of the sets that a set can match
   through each shingle. A set is assigned to the shingle's *cell* (candidate bucket) only if that bound admits the
   smallest set whose own bound for the shingle is at least its own size. Similar sets therefore always share a
   cell, while pages that only share a template do not.
3. Coalesce small cells into tiles. Split each large cell into tiles, replicating its most typical set to all of them.
4. Self-join each tile using its tree (see :mod:`shelftag.llm.count_tree`) and compute connected components.
5. In each split cell, probe all tiles with the sets outside the largest component. This recovers links across
   tiles, and even a very large near-duplicate cluster leaves few such unmatched sets.

:func:`find_near_duplicates` runs these steps and finds enough links to connect every component.
:func:`find_similar_pairs` finds every link: from step 3 on, it compares all pairs of splits within a cell.
Shingles are compared by their 64-bit hashes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftag.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from shelftag.llm.blocks import (
    BLOCK_BYTES,
    KEY_VALUE_SCHEMA,
    Blocks,
    GlobalHashCounts,
    map_groups,
)
from shelftag.llm.components import connected_components
from shelftag.llm.count_tree import GROUPS, Tile
from shelftag.llm.tables import stage
from shelftag.llm.texts import Texts, Words
from shelftag.operators.joins import skewed_join

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Target average tile size, measured in shingles plus count vector coordinates.
TILE_WEIGHT = 1 << 17

_SETS = "doc_id bigint, n_shingles bigint, digest binary, typicality double, prefix array<bigint>, shared binary"
_LINKS = "doc_id bigint, other_id bigint, similarity double, least_id bigint"
_LINKABLE = "digest IS NOT NULL AND doc_id IS NOT NULL"
_PAIRS = "doc_id bigint, digest binary, other_id bigint, other_digest binary, similarity double"


class NearDuplicates(NamedTuple):
    """The result of :func:`find_near_duplicates`."""

    # One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.
    members: DataFrame
    # ``doc_id``, ``other_id`` and ``similarity`` of enough verified links to connect every component.
    links: DataFrame


class SimilarPairs(NamedTuple):
    """The result of :func:`find_similar_pairs`. A *class* is a group of rows with identical shingle sets."""

    # One row per input row: ``doc_id``, ``n_shingles``, ``class_id`` (the smallest id in its class) and
    # ``n_links`` (the number of other rows similar to it, including those in its own class).
    members: DataFrame
    # ``doc_id``, ``other_id`` and ``similarity`` for each pair of similar classes, with the smaller class id first.
    pairs: DataFrame


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> NearDuplicates:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle. Null or blank texts have no shingles and are never linked.
    Rows with the same id form one graph node. Rows with a null id are never linked and get a null
    component. Each text, however long, is processed as one set in a single task. Empty input gives empty results,
    and other columns are ignored.
    """
    shingle_sets = _stage_shingle_sets(documents, shingle_words, percent, block_bytes)
    linkable = shingle_sets.filter(_LINKABLE)
    distinct = _deduplicate_sets(linkable)
    cells = _assign_cells(distinct, percent, tile_weight)

    tile_links = _join_tiles(
        _assign_initial_tiles(cells, tile_weight), distinct, percent
    )
    links = stage(
        tile_links.unionByName(_exact_duplicate_links(linkable, distinct)), "links"
    )
    components = connected_components(_link_to_min_id(links))
    split_cells = stage(
        _with_component_id(cells.filter("tiles > 1"), components), "split-cells"
    )
    if not split_cells.isEmpty():
        split_sets = distinct.join(split_cells.select("doc_id"), "doc_id", "left_semi")
        cross_tile_links = stage(
            _join_tiles(
                _assign_unmatched_tiles(split_cells, tile_weight), split_sets, percent
            ),
            "links",
        )
        if not cross_tile_links.isEmpty():
            links = links.unionByName(cross_tile_links)
            components = connected_components(
                components.union(_link_to_min_id(cross_tile_links))
            )
    return NearDuplicates(
        _with_component_id(shingle_sets.select("doc_id", "n_shingles"), components),
        links.drop("least_id"),
    )


def find_similar_pairs(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, using the same shingling as :func:`find_near_duplicates`.

    Exact duplicates are counted but not paired. Near duplicates are paired, so the output is quadratic in
    cluster size, although the work per task is not. A row with a null id or no words forms its own class and has
    no links. Duplicate rows and ids are counted once per occurrence. Empty input gives empty results, and other
    columns are ignored.
    """
    shingle_sets = _stage_shingle_sets(documents, shingle_words, percent, block_bytes)
    linkable = shingle_sets.filter(_LINKABLE)
    distinct = _deduplicate_sets(linkable)
    assignments = _assign_pairwise_tiles(
        _assign_cells(distinct, percent, tile_weight), tile_weight
    )
    pairs = stage(_find_pairs_in_tiles(assignments, distinct, percent), "pairs")

    class_aggs = F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows")
    classes = stage(linkable.groupBy("digest").agg(*class_aggs), "classes")
    edges = pairs.select("digest", "other_digest").union(
        pairs.select("other_digest", "digest")
    )
    neighbor_sizes = skewed_join(edges, classes, "digest").select(
        F.col("other_digest").alias("digest"), "n_rows"
    )
    by_digest = classes.unionByName(neighbor_sizes, allowMissingColumns=True).groupBy(
        "digest"
    )
    link_counts = by_digest.agg(
        F.min("class_id").alias("class_id"), (F.sum("n_rows") - 1).alias("n_links")
    )
    members = skewed_join(
        linkable.select("doc_id", "n_shingles", "digest"),
        stage(link_counts, "link-counts"),
        "digest",
    )
    singletons = shingle_sets.filter(~F.expr(_LINKABLE)).select(
        "doc_id", "n_shingles", "doc_id", F.lit(0)
    )
    members = members.select("doc_id", "n_shingles", "class_id", "n_links").union(
        singletons
    )
    return SimilarPairs(members, pairs.select("doc_id", "other_id", "similarity"))


def deduplicate_by_component(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, keep the one with the greatest text, breaking ties by the greatest value of the
    other columns cast to a string. All rows with a null id are kept.
    """
    duplicates = (
        members.filter("doc_id <> component_id")
        .select("doc_id", "component_id")
        .distinct()
    )
    keyed = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("document")
    )
    order = (
        F.desc("document.text"),
        F.col("document").dropFields("text").cast("string").desc(),
    )
    ranked = keyed.withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    )
    # Spark would push an anti join below the window and shuffle all rows of a hot key before dropping any.
    deduplicated = (
        ranked.filter("place = 1")
        .join(duplicates, "doc_id", "left")
        .filter("component_id IS NULL")
    )
    return deduplicated.select("document.*").union(documents.filter("doc_id IS NULL"))


def _hash_shingles(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in row order, and the row index of each hash."""
    words = Words.of(Texts.of(table["text"]).lowered())
    hashes = words.window_hashes(length)
    is_shingle = words.starts_window(length)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < length))
    starts = words.offsets[short_rows]
    counts = words.counts[short_rows]
    positional_hashes = mix64(
        words.hashes[concat_ranges(starts, counts)]
        + concat_ranges(np.ones_like(starts), counts).view(np.uint64)
    )
    hashes[starts], is_shingle[starts] = (
        mix64(segment_sums(positional_hashes, sizes_to_offsets(counts))),
        True,
    )

    hashes = hashes[is_shingle]
    row_ids = words.rows()[is_shingle]
    dedup_keys = hashes + row_ids.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(dedup_keys)
    is_first = np.zeros(len(hashes), bool)
    is_first[order[run_offsets(dedup_keys[order])[:-1]]] = True
    return hashes[is_first], row_ids[is_first]


def _shingle_sets(blocks: Blocks, length: int, percent: int) -> DataFrame:
    """Build each row's shingle set, with a ``digest``, ``prefix`` and ``shared`` shingles unless it cannot match."""
    hash_counts = GlobalHashCounts(blocks.route)

    def build_sets(_: int, table: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, row_ids = _hash_shingles(table, length)
        doc_freqs = hash_counts.read(responses, hashes)
        sizes = np.bincount(row_ids, minlength=table.num_rows)
        digests = np.column_stack(
            [
                segment_sums(half, sizes_to_offsets(sizes))
                for half in (hashes, mix64(hashes))
            ]
        )
        # A match covers at least ``percent`` of this set, so it must contain one of any ``slack + 1`` shared shingles.
        slack = (
            np.bincount(row_ids[doc_freqs > 1], minlength=table.num_rows)
            + sizes * percent // -100
        )
        is_linkable = (slack >= 0) & (sizes > 0)
        shared_idx = np.flatnonzero((doc_freqs > 1) & is_linkable[row_ids])
        shared_idx = shared_idx[
            np.lexsort([hashes[shared_idx], doc_freqs[shared_idx], row_ids[shared_idx]])
        ]
        offsets = sizes_to_offsets(
            np.bincount(row_ids[shared_idx], minlength=table.num_rows)
        )
        prefix_sizes = np.where(is_linkable, slack + 1, 0)
        prefixes = hashes[shared_idx[concat_ranges(offsets[:-1], prefix_sizes)]].view(
            np.int64
        )
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    list(map(bytes, digests)), pa.binary(), mask=~is_linkable
                ),
                "typicality": segment_sums(np.log(doc_freqs[shared_idx]), offsets)
                / np.maximum(sizes, 1),
                "prefix": pa.ListArray.from_arrays(
                    sizes_to_offsets(prefix_sizes), prefixes
                ),
                "shared": Texts(
                    hashes[shared_idx].view(np.uint8), 8 * offsets
                ).to_arrow(),
            }
        )

    partial_counts = blocks.apply(
        lambda block, table: hash_counts.report(
            block, _hash_shingles(table, length)[0]
        ),
        KEY_VALUE_SCHEMA,
    )
    return blocks.receive(hash_counts.total(partial_counts), build_sets, _SETS)


def _stage_shingle_sets(
    documents: DataFrame, length: int, percent: int, block_bytes: int
) -> DataFrame:
    if length < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity lies between 1 and 100 percent"
        )
    return stage(
        _shingle_sets(Blocks.of(documents, block_bytes), length, percent),
        "shingle-sets",
    )


def _deduplicate_sets(linkable: DataFrame) -> DataFrame:
    # The digest determines the other columns, so the minimum struct is the row with the smallest id.
    min_row = F.min(
        F.struct("doc_id", "n_shingles", "typicality", "prefix", "shared")
    ).alias("row")
    return stage(
        linkable.groupBy("digest").agg(min_row).select("digest", "row.*"),
        "distinct-sets",
    )


def _exact_duplicate_links(shingle_sets: DataFrame, distinct: DataFrame) -> DataFrame:
    canonical_ids = distinct.select("digest", F.col("doc_id").alias("other_id"))
    duplicates = skewed_join(
        shingle_sets.select("doc_id", "digest"), canonical_ids, "digest"
    ).filter("doc_id <> other_id")
    return duplicates.select(
        "doc_id",
        "other_id",
        F.lit(1.0).alias("similarity"),
        F.col("other_id").alias("least_id"),
    )


def _assign_cells(distinct: DataFrame, percent: int, tile_weight: int) -> DataFrame:
    """Assign sets to cells, adding each cell's number of ``tiles`` and ``hub``, the digest of its most typical set."""
    shingles = distinct.selectExpr(
        "doc_id",
        "n_shingles",
        "size(prefix) AS n",
        "posexplode(prefix) AS (at, shingle)",
    )
    max_overlap = f"(n - 1 - at + (n_shingles * {percent} + 99) DIV 100)"
    prefixes = shingles.withColumn(
        "reach", F.expr(f"{max_overlap} * {100 + percent} DIV {percent} - n_shingles")
    )
    # ``reach`` is the largest set size that can match through this shingle. The smaller set of a similar pair always
    # has ``reach >= n_shingles``. The cell key packs the size and id hash of the smallest such set.
    cell_key = F.expr(
        "if(reach >= n_shingles, shiftleft(n_shingles, 32) | shiftrightunsigned(xxhash64(doc_id), 32), NULL)"
    )
    shingle_cells = prefixes.groupBy("shingle").agg(
        F.min(cell_key).alias("cell"), F.count("*").alias("sets")
    )
    candidates = skewed_join(
        prefixes,
        shingle_cells.filter("sets > 1 AND cell IS NOT NULL").drop("sets"),
        "shingle",
    )
    doc_cells = (
        candidates.filter("reach >= shiftright(cell, 32)")
        .select("doc_id", "cell")
        .distinct()
    )
    weighted_sets = distinct.select(
        "doc_id", "digest", "typicality", (F.col("n_shingles") + GROUPS).alias("weight")
    )
    members = stage(doc_cells.join(weighted_sets, "doc_id"), "cell-members")
    n_tiles = F.least(
        F.ceil(F.sum("weight") / tile_weight), F.ceil(F.count("*") / 2)
    ).alias("tiles")
    hub_digest = F.max_by("digest", F.struct("typicality", "digest")).alias("hub")
    return stage(
        _join_cell_stats(members, members.groupBy("cell").agg(n_tiles, hub_digest)),
        "cells",
    )


def _join_cell_stats(members: DataFrame, cell_stats: DataFrame) -> DataFrame:
    # Materialize the stats so that Spark can also split skewed cells that are too small to be salted.
    # It cannot do so when joining directly against an aggregate.
    return skewed_join(members, stage(cell_stats, "cell-figures"), "cell")


def _own_and_all_splits(split_count_col: str) -> tuple[Column, Column]:
    """Return two array columns: the index of the split a set hashes to, and all split indices of its cell."""
    return F.array(
        F.pmod(F.xxhash64("cell", "digest"), F.col(split_count_col))
    ), F.sequence(F.lit(0), F.col(split_count_col) - 1)


def _tile_key(cells: DataFrame, tile_weight: int, *split_cols: Column | str) -> Column:
    """Return the tile key: a hash bucket for a small cell, or a hash of the cell and ``split_cols`` for a split one."""
    n_buckets = math.ceil(
        (cells.filter("tiles = 1").agg(F.sum("weight")).first()[0] or 1) / tile_weight
    )
    return F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("cell"), n_buckets)).otherwise(
        F.xxhash64("cell", *split_cols)
    )


def _assign_pairwise_tiles(cells: DataFrame, tile_weight: int) -> DataFrame:
    """Assign one tile to each split of a cell (``side`` 0) and one to each pair of splits (sides -1 and 1)."""
    own_split, all_splits = _own_and_all_splits("tiles")
    assignments = cells.withColumn("own", own_split[0]).withColumn(
        "other", F.explode(all_splits)
    )
    tile = _tile_key(
        cells, tile_weight, F.least("own", "other"), F.greatest("own", "other")
    )
    side = F.signum(F.col("own") - F.col("other")).cast("int")
    return assignments.select(
        tile.alias("tile"), "digest", side.alias("side")
    ).distinct()


def _assign_initial_tiles(cells: DataFrame, tile_weight: int) -> DataFrame:
    own_split, all_splits = _own_and_all_splits("tiles")
    split = F.explode(
        F.when(F.col("digest") == F.col("hub"), all_splits).otherwise(own_split)
    )
    tile = _tile_key(cells, tile_weight, "part")
    assignments = cells.withColumn("part", split)
    return assignments.select(
        tile.alias("tile"),
        "digest",
        F.col("doc_id").alias("label"),
        F.lit(True).alias("probes"),
    )


def _assign_unmatched_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Pair each split of a cell with each tile-sized batch (``squad``) of the sets outside its largest component."""
    component_weights = members.groupBy("cell", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    largest_component = F.max_by(
        "component_id", F.struct("weight", "component_id")
    ).alias("largest")
    n_batches = F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
        "squads"
    )
    members = _join_cell_stats(
        members,
        component_weights.groupBy("cell")
        .agg(largest_component, n_batches)
        .filter("squads > 0"),
    )

    def assign_tiles(
        df: DataFrame, splits: Column, batches: Column, is_probe: bool
    ) -> DataFrame:
        assignments = df.withColumn("part", F.explode(splits)).withColumn(
            "squad", F.explode(batches)
        )
        tile = F.xxhash64("cell", "part", "squad").alias("tile")
        label = F.col("component_id").alias("label")
        return assignments.select(
            tile, "digest", label, F.lit(is_probe).alias("probes")
        )

    (own_split, all_splits), (own_batch, all_batches) = _own_and_all_splits(
        "tiles"
    ), _own_and_all_splits("squads")
    unmatched = members.filter("component_id <> largest")
    return assign_tiles(members, own_split, all_batches, False).unionByName(
        assign_tiles(unmatched, all_splits, own_batch, True)
    )


def _build_tile_index(shingle_sets: pa.Table, percent: int) -> Tile:
    shared = Texts.of(shingle_sets["shared"])
    return Tile(
        shared.data.view(np.int64),
        shared.offsets // 8,
        shingle_sets["n_shingles"].to_numpy(),
        percent,
    )


def _find_pairs_in_tiles(
    places: DataFrame, distinct: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct pairs of similar sets that are both on side 0, or on opposite sides, of a ``tile``."""

    def join_tile(_: int, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        index = _build_tile_index(tile, percent)
        sides = tile["side"].to_numpy()
        row_ids = np.arange(tile.num_rows)
        matches = [
            index.partners(probe, (row_ids > probe) & (sides == -sides[probe]))
            for probe in row_ids
        ]
        left = np.repeat(row_ids, [len(neighbors) for neighbors, _ in matches])
        right, similarity = map(np.concatenate, zip(*matches))
        pair_columns = [
            tile[column].take(indices)
            for indices in (left, right)
            for column in ("doc_id", "digest")
        ]
        return pa.table(
            [*pair_columns, similarity],
            ["doc_id", "digest", "other_id", "other_digest", "similarity"],
        )

    shingle_sets = distinct.select("digest", "doc_id", "n_shingles", "shared")
    return map_groups(
        places.join(shingle_sets, "digest"), "tile", join_tile, _PAIRS
    ).distinct()


def _join_tiles(places: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Return the links within each ``tile``, each with the smallest ``label`` in its tile-local component."""

    def join_tile(_: int, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [
                ("typicality", "descending"),
                ("digest", "ascending"),
                ("probes", "ascending"),
            ]
        )
        ids = tile["doc_id"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        matches = _build_tile_index(tile, percent).connect(
            labels, np.flatnonzero(tile["probes"].to_numpy())
        )
        links = np.array(list(matches)).reshape(-1, 3).T
        (left, right), similarity = links[:2].astype(np.int64), links[2]
        return pa.table(
            {
                "doc_id": ids[left],
                "other_id": ids[right],
                "similarity": similarity,
                "least_id": labels[left],
            }
        )

    shingle_sets = distinct.select(
        "digest", "doc_id", "n_shingles", "typicality", "shared"
    )
    return map_groups(
        places.join(shingle_sets, "digest"), "tile", join_tile, _LINKS
    ).distinct()


def _link_to_min_id(links: DataFrame) -> DataFrame:
    """Link both endpoints to ``least_id``, which preserves the components and makes them nearly star-shaped."""
    return links.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id"), "least_id"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.filter("doc_id IS NOT NULL").join(components, "doc_id", "left")
    all_rows = joined.unionByName(df.filter("doc_id IS NULL"), allowMissingColumns=True)
    return all_rows.withColumn("component_id", F.coalesce("component_id", "doc_id"))
