"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own probabilities for the pieces of one fixed vocabulary. They are fitted
by expectation maximisation (EM) on the word counts of all labelled documents. Only lowercased
runs of letters are used, since digits and symbols say little about a language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.scratch import materialize, workspace
from tallymill.llm.lattice import Lattice, Vocabulary, pre_tokenize
from tallymill.llm.support.batches import (
    Columns,
    map_batches,
    map_text,
    sliced,
    limit_arrow_batch_size,
    sanitize_text,
)
from tallymill.llm.support.words import Words, split_words
from tallymill.operators.joins import fits_broadcast

UNDETERMINED = "und"

# Additive smoothing for piece counts, so that one unseen piece doesn't rule a language out.
_PSEUDO_COUNT = 0.05

# A task flushes its buffered word counts once they reach this many rows.
_COUNTS_PER_TASK = 600_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape (languages, pieces)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probs: np.ndarray

    def classify(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its posterior, assuming a uniform prior."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = _extract_letter_runs(texts)
        lattice = Lattice(words.distinct, self.vocabulary)
        scores = np.array(
            [
                words.codes.looked_up(lattice.log_likelihoods(row)).sums()
                for row in self.log_probs
            ]
        )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letters = words.codes.lengths > 0
        lang_ids = np.where(has_letters, scores.argmax(axis=0), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            posterior * has_letters,
        )


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    The corpus is scanned once, and each iteration reads only its distinct words. If no labelled
    text contains a letter, the model has no languages. The model must fit in a single broadcast.
    """
    with workspace(docs.sparkSession), limit_arrow_batch_size(docs.sparkSession):
        labelled = docs.where(F.col("lang").isNotNull()).select("lang", sanitize_text())
        counts = map_batches(
            labelled, _count_words, "lang string, word string, n bigint"
        )
        counts = materialize(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
        languages = _collect_languages(counts, vocabulary)
        initial_log_probs = np.tile(vocabulary.log_probs, (len(languages), 1))
        model = LanguageModel(vocabulary, languages, initial_log_probs)
        for _ in range(iterations if languages else 0):
            model = _run_em_step(model, counts)
    return model


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` (0 to 1), based on the full text.

    Null texts and texts without letters get `UNDETERMINED` and 0, as does every text if the
    model has no languages. Ties go to the language that sorts first.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return map_text(
        spark, text, lambda texts: broadcast_model.value.classify(texts), schema
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` has a language score above ``min_score``.

    Scoring runs eagerly and only once, however often the result is read. A model with no
    languages can't score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    spark = docs.sparkSession
    join_key = F.xxhash64("doc_id", "text")
    with limit_arrow_batch_size(spark):
        low_score_docs = docs.where(
            predict_language(spark, model)["score"] <= min_score
        )
        rejected_keys = materialize(low_score_docs.select(join_key.alias("key")))
    lookup = (
        F.broadcast(rejected_keys) if fits_broadcast(rejected_keys) else rejected_keys
    )
    return docs.join(lookup, join_key == rejected_keys["key"], "left_anti")


def _extract_letter_runs(texts: pa.Array) -> Words:
    def split_on_non_letters(words: pa.Array) -> pa.ListArray:
        # Combining marks stay with the preceding letter. Prepending a space makes marks at the
        # start of a word, which have no base letter, part of a separator.
        padded = pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")
        return pc.split_pattern_regex(padded, r"[^\p{L}\p{M}]\P{L}*")

    return pre_tokenize(split_words(texts).split(split_on_non_letters))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: list[pa.Table] = []
    for batch in sliced(batches):
        words = _extract_letter_runs(batch["text"])
        languages = batch["lang"].dictionary_encode()
        lang_ids = languages.indices.to_numpy().astype(np.int64)[
            words.codes.row_numbers
        ]
        pairs, counts = np.unique(
            lang_ids << 32 | words.codes.values, return_counts=True
        )
        columns = [
            languages.dictionary.take(pairs >> 32),
            words.distinct.take(pairs & 0xFFFFFFFF),
        ]
        buffer.append(pa.table([*columns, counts], ["lang", "word", "n"]))
        if sum(map(len, buffer)) >= _COUNTS_PER_TASK:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> Iterator[Columns]:
    by_word = pa.concat_tables(counts).group_by(["lang", "word"], use_threads=False)
    totals = by_word.aggregate([("n", "sum")]).select(["lang", "word", "n_sum"])
    return (batch.columns for batch in totals.to_batches())


def _collect_languages(counts: DataFrame, vocabulary: Vocabulary) -> list[str]:
    max_languages = max(
        settings.get_max_broadcast_bytes(counts.sparkSession)
        // vocabulary.log_probs.nbytes,
        16,
    )
    languages = counts.select("lang").distinct().limit(max_languages + 1).collect()
    if len(languages) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages need a higher {settings.MAX_BROADCAST_BYTES}"
        )
    return sorted(language for (language,) in languages)


def _run_em_step(model: LanguageModel, counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting one expected count per language and piece to the driver."""
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_model = broadcast_model.value
        piece_counts = np.zeros_like(current_model.log_probs)
        for batch in batches:
            lang_ids = pc.index_in(
                batch["lang"], pa.array(current_model.languages)
            ).to_numpy()
            for lang_id in np.unique(lang_ids):
                lang_batch = batch.filter(lang_ids == lang_id)
                lattice = Lattice(lang_batch["word"], current_model.vocabulary)
                piece_counts[lang_id] += lattice.expected_counts(
                    current_model.log_probs[lang_id], lang_batch["n"].to_numpy()
                )
        nonzero_indices = np.flatnonzero(piece_counts)
        yield nonzero_indices, piece_counts.ravel()[nonzero_indices]

    partial_counts = map_batches(
        counts, compute_expected_counts, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    smoothed = np.full(model.log_probs.shape, _PSEUDO_COUNT)
    smoothed.ravel()[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(model.vocabulary, model.languages, log_probs)
