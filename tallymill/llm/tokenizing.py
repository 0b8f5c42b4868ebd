"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.support.ragged import Ragged, lengths_to_offsets
from tallymill.llm.support.words import split_words

# Size limit for each worker's cache of words and their token ids.
_MAX_CACHE_BYTES = 16 << 20

# The library's Encoding objects are large, so limit how many are in memory at once.
_TEXTS_PER_CALL = 1024

# Some other letters, such as İ, normalize to a letter plus a combining mark, which merges with the punctuation.
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

_PROBE_TEXT = "Ends, (of) WORDS.\n\tDon't  count: 12.5% café "


class TextEncoder:
    """Encodes full texts without adding special tokens. Small enough to broadcast.

    For tokenizers that process words independently, ignore case and split off punctuation,
    ``by_word`` produces the same ids many times faster by encoding each distinct word once.
    Raises ``ValueError`` if a probe text shows that the tokenizer is incompatible with this mode.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_limit <= 1 << 16 else "<u4")
        probe_ids = self.encode(pa.array([_PROBE_TEXT]))
        if not np.array_equal(
            probe_ids.values, self._encode_each([_PROBE_TEXT]).values
        ):
            raise ValueError(f"{path} can't encode word by word")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must be non-null."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = split_words(texts).split(_split_punctuation)
        return words.codes.expanded(self._encode_words(words.distinct))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, distinct_words: pa.Array) -> Ragged:
        word_indices = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = self._encode_each(new_words.to_pylist()).to_bytes()
        token_ids = pa.concat_arrays([self._known_ids, new_ids])
        if (
            self._known_words.nbytes + new_words.nbytes + token_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = token_ids
        return Ragged.from_bytes(token_ids.take(cache_indices), self.dtype)

    def _encode_each(self, texts: list[str]) -> Ragged:
        ids_per_text = [
            encoding.ids
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids_per_text), self.dtype)
        return Ragged(flat_ids, lengths_to_offsets([len(ids) for ids in ids_per_text]))


def _split_punctuation(words: pa.Array) -> pa.ListArray:
    """Split ``Word,`` into ``word`` and ``,``. Words of any other form are left unchanged."""
    stripped = pc.ascii_rtrim(words, ".,;:!?#$%&*")
    is_plain = pc.match_substring_regex(stripped, _PLAIN_LETTERS)
    word_bytes = Ragged.from_bytes(pc.if_else(is_plain, pc.ascii_lower(words), words))
    split_offsets = np.repeat(word_bytes.offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(
        pc.if_else(is_plain, stripped, words)
    ).to_numpy()
    parts = Ragged(word_bytes.values, split_offsets).to_bytes().cast(pa.string())
    return pa.ListArray.from_arrays(
        np.arange(0, len(split_offsets), 2, dtype=np.int32), parts
    )
