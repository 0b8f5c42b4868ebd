"""Loaders for the corpus tables and tokenizer files used by the predefined queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.lattice import Vocabulary
from tallymill.llm.tokenizing import TextEncoder
from tallymill.sources.datasets import table_path


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` with its stored schema."""
    return spark.read.parquet(table_path(folder, table_name))


def load_sentencepiece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the public 32k SentencePiece vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return Vocabulary.from_sentencepiece(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def load_bpe_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the public end-of-word BPE tokenizer from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return TextEncoder(
        _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), by_word=True
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
