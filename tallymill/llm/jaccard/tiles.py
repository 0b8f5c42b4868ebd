"""Exact similarity join within each region, in tiles of bounded size.

Each member has a label, and only members with different labels are compared. Labelling by the
connected components found so far skips nearly all pairs in a large group of near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.scratch import materialize
from tallymill.llm.components import local_connected_components
from tallymill.llm.jaccard.similarity import SimilarityConfig
from tallymill.llm.support.batches import arrow_schema, make_importable
from tallymill.llm.support.ragged import Ragged
from tallymill.operators.joins import lookup_join

_EDGE_SCHEMA = "left bigint, right bigint"

_SHINGLES_PER_BLOCK = 500_000
_SHINGLES_PER_PRODUCT = 4096

# Blocks shrink to reach this many tiles per task, but not below this fraction of their full size.
_TILES_PER_TASK = 2
_MIN_BLOCK_FRACTION = 1 / 24


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    all_links: bool,
) -> DataFrame:
    """Return similarity edges between labels, given rows of ``region``, ``doc_id`` and ``label``.

    Each region is split into blocks of about ``block_size`` documents, fewer if they are long or
    tasks would be idle. A tile compares two blocks. Unless ``all_links`` is set, a tile emits only
    enough edges to preserve its connected components.
    """
    make_importable(members.sparkSession)
    schema = arrow_schema(_EDGE_SCHEMA)

    def join_tile(tile: pa.Table) -> pa.Table:
        block_ids, labels, sizes = (
            tile[name].to_numpy() for name in ("block", "label", "size")
        )
        rows, columns = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        shingles = Ragged.from_lists(tile["shingles"].combine_chunks())
        overlaps = intersection_sizes(shingles.take(rows), shingles.take(columns))
        is_match = similarity.links(
            overlaps, sizes[rows, None] + sizes[columns] - overlaps
        )
        left, right = np.nonzero(is_match & (labels[rows, None] != labels[columns]))
        edges = labels[rows[left]], labels[columns[right]]
        return pa.table(
            list(edges if all_links else local_connected_components(*edges)),
            schema=schema,
        )

    load = F.greatest(F.lit(1 / block_size), F.col("size") / _SHINGLES_PER_BLOCK).alias(
        "load"
    )
    assignments = _assign_tiles(
        materialize(members.join(sets.select("doc_id", load), "doc_id"))
    )
    with_shingles = assignments.join(
        sets.select("doc_id", "size", "shingles"), "doc_id"
    )
    return with_shingles.groupBy("region", "low", "high").applyInArrow(
        join_tile, _EDGE_SCHEMA
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    common = np.intersect1d(left.values, right.values)
    sides = []
    for sets in (left, right):
        sets = sets.where(np.isin(sets.values, common))
        sides.append(
            (len(sets), sets.row_numbers, np.searchsorted(common, sets.values))
        )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(common) - start)
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, start, width) for side in sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _build_incidence_matrix(
    n_sets: int, rows: np.ndarray, columns: np.ndarray, start: int, width: int
) -> np.ndarray:
    in_bounds = (columns >= start) & (columns < start + width)
    matrix = np.zeros((n_sets, width), np.float32)
    matrix[rows[in_bounds], columns[in_bounds] - start] = 1
    return matrix


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``low``, ``high``) that includes its ``block``.

    Members with a region's dominant label go in the last blocks, which needn't be compared with
    each other.
    """
    label_loads = members.groupBy("region", "label").agg(F.sum("load").alias("load"))
    regions = label_loads.groupBy("region").agg(
        F.count("*").alias("labels"),
        F.max_by("label", F.struct("load", "label")).alias("main_label"),
        F.max("load").alias("main_load"),
        F.sum("load").alias("region_load"),
    )
    regions = materialize(regions.where(F.col("labels") > 1))
    (full_tiles,) = regions.agg(F.sum(F.pow("region_load", 2) / 2)).first()
    target_tiles = _TILES_PER_TASK * settings.get_shuffle_partitions(
        members.sparkSession
    )
    block_load = min(
        max(((full_tiles or 0) / target_tiles) ** 0.5, _MIN_BLOCK_FRACTION), 1
    )

    n_main_blocks = F.ceil(F.col("main_load") / block_load)
    n_other_blocks = F.ceil((F.col("region_load") - F.col("main_load")) / block_load)
    is_main = F.col("label") == F.col("main_label")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(is_main, n_other_blocks + F.pmod(doc_hash, n_main_blocks))
    n_paired_blocks = F.when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    return (
        lookup_join(members, regions, ["region"], "inner")
        .withColumn("block", block_id.otherwise(F.pmod(doc_hash, n_other_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("region", "low", "high", "block", "doc_id", "label")
    )
