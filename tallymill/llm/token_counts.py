"""Count tokens under a unigram tokenizer without materializing the tokens.

The distinct pre-tokens of a batch are inserted into a trie, so forward scores are computed once
per shared prefix. Each terminal node stores its token count, and a document's count is the sum
over its pre-tokens. There is no shuffle, so frequent words reduce work instead of causing skew.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.lattice import Lattice, Vocabulary, pre_tokenize
from tallymill.llm.support.batches import Columns, map_text
from tallymill.llm.support.words import split_words


def count_text_tokens(
    spark: SparkSession, vocabulary: Vocabulary, text_col: Column | str = "text"
) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``log_likelihood`` for each full text.

    ``n_tokens`` is the length of the most likely segmentation (the shortest on ties), and
    ``log_likelihood`` marginalizes over all segmentations. Whitespace only separates words.
    Out-of-vocabulary characters fall back to one token per byte. Null or blank text yields zeros.
    """
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        pre_tokens = pre_tokenize(words)
        log_probs = broadcast_vocab.value.log_probs
        lattice = Lattice(pre_tokens.distinct, broadcast_vocab.value)
        return (
            words.codes.lengths,
            pre_tokens.codes.looked_up(lattice.best_lengths(log_probs)).sums(),
            pre_tokens.codes.looked_up(lattice.log_likelihoods(log_probs)).sums(),
        )

    return map_text(
        spark,
        text_col,
        count_batch,
        "n_words bigint, n_tokens bigint, log_likelihood double",
    )


def aggregate_token_counts(
    docs_df: DataFrame, vocabulary: Vocabulary, by: str = "source"
) -> DataFrame:
    """Count documents, words and tokens grouped by ``by``. Null keys form their own group."""
    counts_df = docs_df.select(
        F.col(by).alias("key"), count_text_tokens(docs_df.sparkSession, vocabulary)
    )
    totals_df = (
        counts_df.toDF("key", "counts")
        .groupBy("key")
        .agg(F.count("*"), F.sum("counts.n_words"), F.sum("counts.n_tokens"))
    )
    return totals_df.toDF(by, "n_documents", "n_words", "n_tokens")
