"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` unchanged, regardless of schema. Each stage's result is
materialized in the scratch directory before the next one starts, so losing an executor reruns one
task rather than the upstream stages. All stages accept an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.core.scratch import materialize_result, new_scratch_path
from tallymill.llm.decontamination import decontaminate
from tallymill.llm.jaccard.join import drop_near_duplicates
from tallymill.llm.language import fit_language_model, filter_by_language_score
from tallymill.llm.queries import store_and_verify_tokens, plan_training_mix
from tallymill.llm.tables import load_sentencepiece_vocabulary, read_corpus_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language is more probable than all others combined.

    The model is trained on rows that have a ``lang``. Documents with no letters are dropped.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs, load_sentencepiece_vocabulary())
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, similarity 0.8).

    Rows with the same id count as duplicates, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or modified passage from the ``benchmark`` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that sources reach their target weights."""
    return plan_training_mix(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write each row as Huffman-coded token ids and return its store location and checksum."""
    return store_and_verify_tokens(docs, path)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_overlaps),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, token_path: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    The token store is kept at ``token_path``, which is logged and defaults to a new path in the
    scratch directory. Intermediate results are deleted.
    """
    token_path = token_path or new_scratch_path(spark, "tokens")
    *selection_stages, write_stage = (stage for _, stage in STAGES)

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for stage in selection_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, token_path)

    return materialize_result(spark, apply_stages)
