"""Exact Jaccard similarity self-join of documents on their word shingles.

Jaccard distance is a metric, so documents can be partitioned into Voronoi regions around pivots,
and the triangle inequality determines which boundary documents to replicate to neighbouring
regions. The stages are `shingles`, `pivots`, `regions` and `tiles`; `join` runs them in that order.
"""
