"""Select the top-level pivots and find the pivots near each document.

Unrelated documents are all at a distance of about 1 from each other, so a few random pivots would
put every document on every boundary. Instead, pivots are chosen to cover the corpus: each document
is either near a pivot or is one. That is too many pivots for a brute-force search, so nearby ones
are found by prefix filtering, using an inverted index of their rarest shingles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.llm.jaccard.similarity import SimilarityConfig
from tallymill.llm.support.ids import exclude_ids
from tallymill.operators.joins import lookup_join

# Minimum group size per selection round. Documents that share an anchor use the one with the lowest
# rarity score as their pivot, and those it doesn't cover move on to the next round. Any left at the
# end become their own pivots, which is slower but misses no pairs.
_GROUP_SIZE_PER_CHOICE = (2, 16, 16, 16, 16, 16)


def find_nearby_pivots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``pivot``, ``distance`` and ``linked`` for each document's nearby pivots.

    The result includes every pivot whose region or window contains the document, and each pivot at
    distance 0 from itself. A region extends to the farthest document assigned to its pivot, and
    ``inside`` indicates whether the document is within that extent.
    """
    assignments = materialize(_assign_pivots(sets, similarity))
    extents = materialize(
        assignments.groupBy("pivot").agg(F.max("distance").alias("extent"))
    )

    probes = lookup_join(sets, assignments.drop("linked"), ["doc_id"], "inner")
    probes = _explode_prefixes(
        probes.withColumn("reach", F.col("distance") + similarity.radius)
    )
    index = lookup_join(
        sets.withColumnRenamed("doc_id", "pivot"), extents, ["pivot"], "inner"
    )
    index = _explode_prefixes(
        index.withColumn("reach", F.col("extent") + similarity.radius)
    )
    index = index.select("shingle", "pivot", "size", "ahead", "reach")
    index = index.toDF("shingle", "other", "other_size", "other_ahead", "other_reach")

    # Positional filter: the overlap is at most the shorter suffix from the first common shingle.
    max_overlap = F.least("ahead", "other_ahead")
    min_distance = 1 - max_overlap / (F.col("size") + F.col("other_size") - max_overlap)
    candidates = materialize(
        probes.join(index, "shingle")
        .where(min_distance <= F.least("reach", "other_reach"))
        .where(F.col("other") != F.col("pivot"))
        .select("doc_id", F.col("other").alias("pivot"))
        .distinct()
    )
    distances = assignments.union(materialize(similarity.measure(candidates, sets)))
    is_inside = (F.col("distance") <= F.col("extent")).alias("inside")
    return lookup_join(distances, extents, ["pivot"], "inner").select(
        *distances.columns, is_inside
    )


def _assign_pivots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document to one pivot.

    The distance is capped so that every document in a pivot's window shares shingles with it.
    """
    max_distance = min(3 * similarity.radius, similarity.threshold / 2)
    unassigned = sets.select("doc_id", "anchor", "oddity")
    assignments = _as_pivots(unassigned.limit(0))
    for min_group_size in _GROUP_SIZE_PER_CHOICE:
        pivot_id = F.min_by("doc_id", F.struct("oddity", "doc_id")).alias("pivot")
        groups = unassigned.groupBy("anchor").agg(
            pivot_id, F.count("*").alias("members")
        )
        pivots = materialize(
            groups.where(F.col("members") >= min_group_size).drop("members")
        )
        if pivots.isEmpty():
            break
        pairs = lookup_join(unassigned, pivots, ["anchor"], "inner").select(
            "doc_id", "pivot"
        )
        distances = materialize(
            similarity.measure(pairs.where("doc_id != pivot"), sets)
        )
        self_assignments = _as_pivots(pivots.select(F.col("pivot").alias("doc_id")))
        covered = distances.where(F.col("distance") <= max_distance).union(
            self_assignments
        )
        assignments = assignments.union(covered)
        unassigned = materialize(exclude_ids(unassigned, covered.select("doc_id")))
    return assignments.union(_as_pivots(unassigned))


def _as_pivots(docs: DataFrame) -> DataFrame:
    self_assignments = docs.select("doc_id", "doc_id", F.lit(0.0), F.lit(True))
    return self_assignments.toDF("doc_id", "pivot", "distance", "linked")


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    """Emit a row per shingle that could be the first shared with a set within distance ``reach``."""
    min_overlap = F.greatest(F.ceil(F.col("size") * (1 - F.col("reach"))), F.lit(1))
    prefix = F.slice("shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int"))
    return (
        sets.withColumns({"ahead": F.size("shingles"), "shingles": prefix})
        .select("*", F.posexplode("shingles").alias("place", "shingle"))
        .withColumn("ahead", F.col("ahead") - F.col("place"))
        .drop("shingles", "place")
    )
