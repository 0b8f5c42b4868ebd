"""Word counts over a stream of text lines in the ``value`` column.

All counts use map-side partial aggregation, so very common words don't become hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize, workspace
from tallymill.functions.text import split_line_into_words
from tallymill.operators.ordering import top_rows
from tallymill.operators.skew import deduplicate_within_batches
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.runner import RunningJob, append_to_folder, publish_batches


def _explode_words(lines: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return lines.select(
        *extra_columns, F.explode(split_line_into_words("value")).alias("word")
    )


def start_tokenizer(lines: DataFrame, folder: str, drain: bool = True) -> RunningJob:
    """Write every word with its ``line_id`` and its 0-based ``position`` in the line."""
    words = F.posexplode(split_line_into_words("value")).alias("position", "word")
    return append_to_folder(lines.select("line_id", words), folder, drain)


def start_word_count(lines: DataFrame, folder: str, drain: bool = True) -> RunningJob:
    """Maintain a running count of every word and publish all counts after each batch."""
    table = VersionedTable(
        lines.sparkSession, f"{folder}/counts", "word string, count bigint"
    )
    counts = _explode_words(lines).groupBy("word").count()
    return publish_batches(
        counts,
        "complete",
        lambda batch_df, _: table.commit(batch_df),
        table.read,
        folder,
        drain,
    )


def start_word_count_once(
    lines: DataFrame, folder: str, drain: bool = True
) -> RunningJob:
    """Deduplicate lines by ``line_id``, then count words as in `start_word_count`.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in state.
    """
    batch_deduplicated = deduplicate_within_batches(
        lines.select("line_id", "value"), "line_id"
    )
    return start_word_count(
        batch_deduplicated.dropDuplicates(["line_id"]), folder, drain
    )


def start_top_words(
    lines: DataFrame, folder: str, drain: bool = True, count: int = 20
) -> RunningJob:
    """Publish the most frequent words after each batch, breaking ties in code point order.

    Counts only increase, so the only candidates are the previous top words and the batch's words.
    The rest of the vocabulary stays in the state store and isn't read.
    """
    schema = "position int, word string, count bigint"
    table = VersionedTable(lines.sparkSession, f"{folder}/top_words", schema)
    sort_order = [F.desc("count"), F.asc("word")]

    def process_batch(updated_counts: DataFrame, _: int) -> None:
        batch_top_words = updated_counts.orderBy(*sort_order).limit(count)
        candidates = batch_top_words.unionByName(table.read().drop("position"))
        counts = candidates.groupBy("word").agg(F.max("count").alias("count"))
        table.commit(top_rows(counts, sort_order, count))

    counts = _explode_words(lines).groupBy("word").count()
    return publish_batches(counts, "update", process_batch, table.read, folder, drain)


def start_hourly_word_count(
    lines: DataFrame, folder: str, drain: bool = True
) -> RunningJob:
    """Maintain a table of word counts per hour of ``sent_at``, accepting arbitrarily late lines.

    Without a watermark, a state store would have to retain every past hour, so the table is the
    only state. Each batch upserts counts only for the hour and word pairs it contains.
    """
    spark = lines.sparkSession
    keys = ["hour_start", "word"]
    schema = "hour_start timestamp_ntz, word string, count bigint"
    table = KeyedTable(spark, f"{folder}/hourly_counts", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() >= batch_id:
            return
        with workspace(spark):
            counts = _explode_words(batch_df, "hour_start").groupBy(*keys).count()
            if table.exists():
                batch_counts = materialize(counts)
                combined = batch_counts.unionByName(
                    table.read(among=batch_counts.select(*keys))
                )
                counts = combined.groupBy(*keys).agg(F.sum("count").alias("count"))
            table.upsert(counts, version=batch_id)

    hourly_lines = lines.dropna(subset=["sent_at", "value"]).select(
        _start_of_hour(F.col("sent_at")).alias("hour_start"), "value"
    )
    return publish_batches(
        hourly_lines, "append", process_batch, table.read, folder, drain
    )


def _start_of_hour(timestamp: Column) -> Column:
    # date_trunc would convert through the session time zone, which skips an hour when DST starts.
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def start_frequent_words(
    lines: DataFrame, folder: str, drain: bool = True, one_in: int = 1000
) -> RunningJob:
    """Track heavy hitters with ``4 * one_in`` counters, regardless of vocabulary size.

    Given N total words, every word that occurs at least ``N / one_in`` times is reported, and
    none that occurs less than half as often. Estimates undercount by at most ``N / (4 * one_in)``.

    The counters are a Misra-Gries summary, into which each batch's exact counts are merged
    (Agarwal et al., "Mergeable Summaries", 2012).
    """
    table = VersionedTable(
        lines.sparkSession, f"{folder}/summary", "word string, count bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() < batch_id:
            table.commit(
                _merge_summary(table.read(), batch_df, 4 * one_in), version=batch_id
            )

    def read_output() -> DataFrame:
        return _find_frequent_words(table.read(), one_in)

    return publish_batches(
        lines.select("value").dropna(),
        "append",
        process_batch,
        read_output,
        folder,
        drain,
    )


def _merge_summary(
    summary: DataFrame, lines: DataFrame, num_counters: int
) -> DataFrame:
    """Merge the word counts of ``lines`` into a summary. The null-word row holds the total."""
    words = F.col("words")
    occurrences = (
        lines.select(split_line_into_words("value").alias("words"))
        .select(
            F.size(words).alias("length"),
            F.explode(F.array_append(words, None)).alias("word"),
        )
        .select(
            "word",
            F.when(F.isnull("word"), F.col("length")).otherwise(1).alias("count"),
        )
    )
    counts = (
        occurrences.unionByName(summary)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    # Decrement all counters by the first evicted count, ranked after the total and retained rows.
    cutoff_rank = num_counters + 2
    top_counts = top_rows(
        counts, [F.desc("count"), F.asc_nulls_first("word")], cutoff_rank
    )
    cutoff_count = F.when(F.col("position") == cutoff_rank, F.col("count")).otherwise(0)
    decrement = F.when(F.isnull("word"), 0).otherwise(
        F.max(cutoff_count).over(Window.partitionBy())
    )
    return top_counts.withColumn("count", F.col("count") - decrement).where(
        F.col("count") > 0
    )


def _find_frequent_words(summary: DataFrame, one_in: int) -> DataFrame:
    estimates = summary.select(
        "word",
        F.col("count").alias("count_estimate"),
        F.max("count").over(Window.partitionBy()).alias("total_words"),
    )
    is_frequent = F.col("count_estimate") >= F.col("total_words") / (2 * one_in)
    return estimates.where(F.col("word").isNotNull() & is_frequent)
