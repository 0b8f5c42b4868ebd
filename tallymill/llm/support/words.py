"""Dictionary-encoded words for a batch of texts, so expensive work runs once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.support.ragged import Ragged, lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``codes`` holds one row per text of indices into ``distinct``."""

    distinct: pa.Array
    codes: Ragged

    def split(self, split_fn: Callable[[pa.Array], pa.ListArray]) -> "Words":
        """Replace each word with its non-empty parts, splitting each distinct word only once."""
        parts = _from_lists(split_fn(self.distinct))
        return Words(parts.distinct, self.codes.expanded(parts.codes))

    def hashes(self) -> Ragged:
        """Return the 64-bit word hashes of each text."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return self.codes.looked_up(hashes)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace (space, and tab through carriage return)."""
    return _from_lists(pc.ascii_split_whitespace(texts))


def _from_lists(lists: pa.ListArray) -> Words:
    encoded = lists.flatten().dictionary_encode()
    dictionary = encoded.dictionary
    codes = Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(lists.value_lengths().to_numpy())
    )
    non_empty = pc.binary_length(dictionary).to_numpy() > 0
    if non_empty.all():
        return Words(dictionary, codes)
    code_map = np.cumsum(non_empty, dtype=np.int32) - 1
    return Words(
        dictionary.filter(non_empty),
        codes.where(non_empty[codes.values]).looked_up(code_map),
    )
