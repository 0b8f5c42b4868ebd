"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.llm.support.batches import Columns, map_batches
from tallymill.operators.joins import lookup_join


def connected_components(
    pairs: DataFrame, max_edges_per_task: int = 200_000
) -> DataFrame:
    """Label each connected ``doc_id`` with the smallest id in its component, as ``component_id``.

    ``pairs`` has two columns of non-null ids. The smallest id of a component gets no output row.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees;
    two iterations at least halve the node count. Once at most ``max_edges_per_task`` edges remain,
    a single task processes them in memory.
    """
    components = pairs.limit(0).toDF("doc_id", "component_id")
    edges = _canonicalize_edges(pairs)
    while edges.count() > max_edges_per_task:
        parents = edges.groupBy("doc_id").agg(
            F.min("component_id").alias("component_id")
        )
        roots = _find_roots(materialize(parents))
        components = materialize(
            _replace_with_roots(components, "component_id", roots).union(roots)
        )
        edges = _canonicalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "doc_id", roots), "component_id", roots
            )
        )
    local_components = map_batches(
        edges.coalesce(1),
        _compute_local_components,
        "doc_id bigint, component_id bigint",
    )
    roots = materialize(local_components)
    if components.isEmpty():
        return roots
    return materialize(
        _replace_with_roots(components, "component_id", roots).union(roots)
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `connected_components` in memory, using the same hook-and-contract algorithm."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices.reshape(2, len(src))
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if all_batches := list(batches):
        yield local_connected_components(
            *(ids.to_numpy() for ids in pa.Table.from_batches(all_batches).columns)
        )


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("component_id")
    )
    return materialize(edges.where(F.col("doc_id") != F.col("component_id")).distinct())


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping, doubling the distance each step."""
    children = parents.select(F.col("doc_id").alias("component_id"))
    while (
        not parents.select("component_id")
        .distinct()
        .join(children, "component_id")
        .isEmpty()
    ):
        parents = materialize(_replace_with_roots(parents, "component_id", parents))
    return parents


def _replace_with_roots(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``id_col`` with their roots, leaving unmatched ids unchanged."""
    joined_df = lookup_join(df, roots.toDF(id_col, "root"), [id_col])
    return joined_df.withColumn(id_col, F.coalesce("root", id_col)).select(*df.columns)
