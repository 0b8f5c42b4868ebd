"""Find, cluster and remove near-duplicate documents.

Each document is represented by the distinct shingles of its full ``text``; see
`build_shingle_sets`. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
Results are exact apart from hash collisions.

A null or blank text has an empty set, which matches nothing. Rows with a null ``doc_id`` are
dropped, and the rest are deduplicated by ``doc_id``. Empty input produces empty results.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize, materialize_result
from tallymill.llm.components import connected_components
from tallymill.llm.jaccard.pivots import find_nearby_pivots
from tallymill.llm.jaccard.regions import partition
from tallymill.llm.jaccard.shingles import find_candidate_sets, summarise_sets
from tallymill.llm.jaccard.similarity import SimilarityConfig
from tallymill.llm.jaccard.tiles import join_regions
from tallymill.llm.support.ids import deduplicate_by_id, exclude_ids
from tallymill.operators.joins import lookup_join

# Larger regions are split. Unsplittable regions are joined in blocks of a few times this size.
LEAF_SIZE = 512
_LEAVES_PER_BLOCK = 3


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with identical sets are represented by their smallest id.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and that representative ``set_id``.
    ``links`` lists each similar pair of distinct sets once, with ``set_id`` < ``other_set_id``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents similar to it.

        Exact duplicates are counted from their group size, without enumerating their pairs.
        """
        group_sizes = materialize(
            self.members.groupBy("set_id").agg(F.count("*").alias("copies"))
        )
        symmetric_edges = self.links.union(self.links.select("other_set_id", "set_id"))
        neighbours = lookup_join(
            symmetric_edges,
            group_sizes.toDF("other_set_id", "copies"),
            ["other_set_id"],
            "inner",
        )
        match_sizes = group_sizes.union(neighbours.select("set_id", "copies"))
        counts = materialize(
            match_sizes.groupBy("set_id").agg((F.sum("copies") - 1).alias("n_links"))
        )
        return lookup_join(self.members, counts, ["set_id"]).select("doc_id", "n_links")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    leaf_size: int = LEAF_SIZE,
) -> SimilarPairs:
    """Find all pairs that meet the similarity threshold.

    A group of near-duplicates has quadratically many pairs; `cluster_near_duplicates` avoids this.
    """
    docs = deduplicate_by_id(docs)
    members, set_ids = _deduplicate_sets(docs, similarity)

    def find_distinct_edges() -> DataFrame:
        edges = _find_edges(docs, set_ids, similarity, leaf_size, all_links=True)
        ordered_edges = edges.select(
            F.least(*edges.columns), F.greatest(*edges.columns)
        )
        return ordered_edges.toDF("set_id", "other_set_id").distinct()

    return SimilarPairs(
        members, materialize_result(docs.sparkSession, find_distinct_edges)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Cluster documents into the connected components of the similarity graph.

    Returns each ``doc_id``, its ``n_shingles``, and its cluster's smallest id as ``component_id``.
    """
    return _compute_clusters(deduplicate_by_id(docs), similarity, leaf_size)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, unchanged."""
    docs = deduplicate_by_id(docs)
    duplicates = _compute_clusters(docs, similarity, LEAF_SIZE).where(
        F.col("doc_id") != F.col("component_id")
    )
    return exclude_ids(docs, materialize(duplicates.select("doc_id")))


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, leaf_size: int
) -> DataFrame:
    members, set_ids = _deduplicate_sets(docs, similarity)

    def compute_components() -> DataFrame:
        edges = _find_edges(docs, set_ids, similarity, leaf_size, all_links=False)
        return connected_components(edges).withColumnRenamed("doc_id", "set_id")

    components = materialize_result(docs.sparkSession, compute_components)
    component_id = F.coalesce("component_id", "set_id").alias("component_id")
    return lookup_join(members, components, ["set_id"]).select(
        "doc_id", "n_shingles", component_id
    )


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `SimilarPairs.members` and the ids of the distinct sets that may have a match."""
    summaries = summarise_sets(docs, similarity)
    representatives = (
        summaries.where(~F.col("lonely")).groupBy("fingerprint").agg(F.min("doc_id"))
    )
    representatives = materialize(representatives.toDF("fingerprint", "set_id"))
    members = lookup_join(summaries, representatives, ["fingerprint"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
    )
    return members, representatives.select(F.col("set_id").alias("doc_id"))


def _find_edges(
    docs: DataFrame,
    set_ids: DataFrame,
    similarity: SimilarityConfig,
    leaf_size: int,
    all_links: bool,
) -> DataFrame:
    """Return all similar id pairs if ``all_links``, else pairs that yield the same components."""
    sets = find_candidate_sets(docs, set_ids, similarity)
    distances = find_nearby_pivots(sets, similarity)
    edges, members = partition(distances, sets, similarity, leaf_size, all_links)
    if all_links:
        members = members.withColumn("label", F.col("doc_id"))
    else:
        edges = connected_components(edges)
        label = F.coalesce("component_id", "doc_id").alias("label")
        members = lookup_join(members, edges, ["doc_id"]).select(
            "region", "doc_id", label
        )
    block_size = _LEAVES_PER_BLOCK * leaf_size
    return edges.union(join_regions(members, sets, similarity, block_size, all_links))
