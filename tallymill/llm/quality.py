"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference covers every byte of
every document and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.byte_network import CHUNK_BYTES, ByteNetwork, Chunks, train
from tallymill.llm.support.batches import (
    Columns,
    map_batches,
    map_text,
    sliced,
    sanitize_text,
)
from tallymill.llm.support.ragged import Ragged, lengths_to_offsets


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 4096,
    chunks_per_document: int = 32,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier to predict ``label_col`` from ``text``, joining on ``doc_id``.

    Samples the ``max_documents`` labelled documents with the lowest id hashes. Each contributes up
    to ``chunks_per_document`` chunks spread across its text, so by default at most 16 MiB are
    collected. Null ids and labels other than 0 and 1 are ignored. Duplicate ids count once, with
    their labels averaged. If no document is labelled, the model scores every text as 0.5.
    """
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches):
            chunks = Chunks.cover(Ragged.from_bytes(batch["text"]))
            sampled = chunks.spaced(np.arange(batch.num_rows), chunks_per_document)
            content = Ragged(
                sampled.content.ravel(),
                lengths_to_offsets(sampled.counts * CHUNK_BYTES),
            )
            yield batch["doc_id"], batch["label"], content.to_bytes()

    chunked_df = map_batches(
        examples.select("doc_id", "label", sanitize_text()),
        sample_chunks,
        "doc_id bigint, label double, content binary",
    )
    sample = (
        chunked_df.groupBy("doc_id", "label")
        .agg(F.min("content").alias("content"))
        .toArrow()
    )
    if sample.num_rows == 0:
        return ByteNetwork.untrained(seed)
    sample = sample.sort_by("doc_id")
    content = Ragged.from_bytes(sample["content"].combine_chunks())
    chunks = Chunks(
        content.values.reshape(-1, CHUNK_BYTES), content.lengths // CHUNK_BYTES
    )
    return train(chunks, sample["label"].to_numpy(), steps, seed)


def predict_quality(
    spark: SparkSession, model: ByteNetwork, text_col: Column | str = "text"
) -> Column:
    """Return the probability of label 1 for each full text. Null text is treated as empty."""

    def score(texts: pa.Array) -> Columns:
        return [model.probabilities(Chunks.cover(Ragged.from_bytes(texts)))]

    return map_text(spark, text_col, score, "score double")["score"]
