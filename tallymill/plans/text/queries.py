"""Queries over ``documents`` and the stored ``text_lines`` feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.functions.text import split_line_into_words, split_text_into_words
from tallymill.operators.layout import ensure_parallelism
from tallymill.operators.ranking import with_rank
from tallymill.sources.datasets import read_table


def split_text(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line of the feed into an array of words."""
    lines = read_table(spark, folder, "text_lines")
    return lines.select("line_id", split_line_into_words("value").alias("words"))


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each line of the feed into one row per word."""
    return split_text(spark, folder).select("line_id", F.explode("words").alias("word"))


def word_frequency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in the documents and rank them by frequency; ties share a rank."""
    texts = ensure_parallelism(
        read_table(spark, folder, "documents").select("text"), splits_per_core=4
    )
    word_counts = (
        texts.select(F.explode(split_text_into_words("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    return with_rank(materialize(word_counts), "count", "word_rank", descending=True)
