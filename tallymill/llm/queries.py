"""Queries that run each corpus operator with production settings on a folder of input tables."""

import logging
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import new_scratch_path
from tallymill.llm.decontamination import contamination_report
from tallymill.llm.jaccard.join import cluster_near_duplicates
from tallymill.llm.jaccard.similarity import SimilarityConfig
from tallymill.llm.language import fit_language_model, predict_language
from tallymill.llm.licenses import detect_licenses
from tallymill.llm.mixing import MixPlan, Source, plan_mix
from tallymill.llm.neighbours import fit_hash, find_nearest_neighbours
from tallymill.llm.quality import fit_quality_model, predict_quality
from tallymill.llm.sharding import write_shards
from tallymill.llm.tables import (
    load_sentencepiece_vocabulary,
    read_corpus_table,
    load_bpe_encoder,
)
from tallymill.llm.token_counts import count_text_tokens
from tallymill.llm.token_files import read_token_checksums, write_token_files

logger = logging.getLogger(__name__)

MIN_QUALITY = 0.7
END_ID = 1
SHARDS = 64
QUERY_SAMPLE_INTERVAL = 100
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=4, threshold=0.85)

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_language_model(
        docs.where(~_is_held_out()), load_sentencepiece_vocabulary()
    )
    predictions = docs.select(
        "doc_id", _is_held_out(), predict_language(spark, model).alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split of the labels."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where(~_is_held_out()))
    scores = docs.select(
        "doc_id", _is_held_out(), predict_quality(spark, model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def stored_token_ids(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Write all documents as encoded token ids and read back their locations and checksums."""
    return store_and_verify_tokens(read_corpus_table(spark, folder, "documents"), path)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(embeddings, queries, fit_hash(embeddings, queries))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, their positions and its legal sentences."""
    docs = read_corpus_table(spark, folder, "documents")
    return docs.select("doc_id", detect_licenses(spark).alias("scan")).select(
        "doc_id", "scan.*"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word usage in the training mix, along with its source's target."""
    return plan_training_mix(read_corpus_table(spark, folder, "documents")).usage()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, unigram token count and log likelihood."""
    docs = read_corpus_table(spark, folder, "documents")
    counts = count_text_tokens(spark, load_sentencepiece_vocabulary()).alias("counts")
    return docs.select("doc_id", counts).select("doc_id", "counts.*")


def document_shards(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Write all documents to 64 shards and read back each one's shard, slot and size in bytes."""
    docs = read_corpus_table(spark, folder, "documents")
    sharded_df = write_shards(
        docs, path or new_scratch_path(spark, "shards"), range(SHARDS)
    )
    size_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return sharded_df.select("doc_id", "shard", "slot", size_bytes.alias("n_bytes"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and single-item overlap."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count using `SOURCE_WEIGHTS`, capped at two epochs."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return plan_mix(docs, assign_weights, scale=1.5, max_epochs=2, shards=SHARDS)


def store_and_verify_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store, by default to the shared scratch folder, and read back its checksums."""
    path = path or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, load_bpe_encoder(), END_ID)
    logger.info("The token store is at %s", path)
    return read_token_checksums(docs.sparkSession, path)


def _is_held_out() -> Column:
    """Flag the 25% of documents that are held out from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
