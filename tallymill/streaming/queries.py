"""Run each streaming job over a full input table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.core.scratch import new_scratch_path
from tallymill.plans.profiles.documents import profile_fields
from tallymill.plans.profiles.tables import new_profile_table
from tallymill.sources.datasets import read_table
from tallymill.streaming import words
from tallymill.streaming.churn import start_churn_scoring
from tallymill.streaming.profiles import start_profile_append
from tallymill.streaming.runner import append_to_folder
from tallymill.streaming.sales import start_sales_totals
from tallymill.streaming.sources import stream_table


def _read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "text_lines")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the text feed, writing each delivered line exactly once."""
    return append_to_folder(
        _read_line_stream(spark, folder), new_scratch_path(spark, "lines")
    ).wait()


def stream_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the text feed into words, each with its line ID and position in the line."""
    return words.start_tokenizer(
        _read_line_stream(spark, folder), new_scratch_path(spark, "words")
    ).wait()


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.start_word_count(
        _read_line_stream(spark, folder), new_scratch_path(spark, "counts")
    ).wait()


def stream_word_count_once(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word after deduplicating redelivered lines."""
    return words.start_word_count_once(
        _read_line_stream(spark, folder), new_scratch_path(spark, "counts")
    ).wait()


def stream_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words."""
    return words.start_top_words(
        _read_line_stream(spark, folder), new_scratch_path(spark, "top-words")
    ).wait()


def stream_hourly_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words per event-time hour, including late-arriving lines."""
    return words.start_hourly_word_count(
        _read_line_stream(spark, folder), new_scratch_path(spark, "hourly")
    ).wait()


def stream_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that each make up at least 0.1% of the feed, using fixed-size state."""
    return words.start_frequent_words(
        _read_line_stream(spark, folder), new_scratch_path(spark, "frequent")
    ).wait()


def stream_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals per store and product, with corrections applied."""
    sales = stream_table(spark, folder, "daily_sales")
    return start_sales_totals(sales, new_scratch_path(spark, "sales-totals")).wait()


def stream_profile_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest profiles into a new table and return each stored document's user name and status."""
    deliveries = stream_table(spark, folder, "profile_docs")
    job = start_profile_append(
        deliveries, new_profile_table(spark), new_scratch_path(spark, "loading")
    )
    return job.wait().select("doc_no", "id", *profile_fields("user_name", "status"))


def stream_churn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every streamed account with a churn model fitted before the stream starts."""
    accounts = stream_table(spark, folder, "churn_accounts")
    training_df = read_table(spark, folder, "churn_accounts")
    return start_churn_scoring(
        accounts, training_df, new_scratch_path(spark, "churn-scores")
    ).wait()
