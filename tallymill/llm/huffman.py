"""Canonical, length-limited Huffman codes for token ids.

A code is fully defined by its code lengths. Each document is byte-aligned, and a checkpoint
records the bit offset of each block of `BLOCK_IDS` ids. Blocks decode independently, which allows
random access by block and vectorized decoding of all blocks in a batch, one id per step.
"""

import numpy as np

from tallymill.llm.support.ragged import Ragged, lengths_to_offsets, concat_ranges

BLOCK_IDS = 128

# The decoder reads 32 bits from a byte boundary, of which up to 7 are already consumed.
MAX_CODE_BITS = 24

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` by package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be given codes of up to {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) <= 1:
        lengths[used_ids] = 1
        return lengths

    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    # An id's code length is the number of levels at which its leaf is selected.
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned in order of length and then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of consecutive bit patterns each codeword covers when padded to the maximum length.
        self._patterns = 1 << (self._bits - lengths[self._ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ids] = lengths_to_offsets(self._patterns)[:-1]
        self._left_aligned <<= np.uint64(64 - self._bits)

    def encode(self, documents: Ragged) -> tuple[Ragged, Ragged]:
        """Return each document's encoded bytes and checkpoints. Documents must be non-empty."""
        sizes = documents.lengths
        code_lengths = self._lengths[documents.values]
        if not code_lengths.all():
            raise ValueError("An id has no code")
        positions = lengths_to_offsets(code_lengths)
        bit_offsets = positions[documents.offsets]
        byte_offsets = lengths_to_offsets(-(-np.diff(bit_offsets) // 8))

        n_blocks = -(-sizes // BLOCK_IDS)
        block_starts = np.repeat(
            documents.offsets[:-1], n_blocks
        ) + BLOCK_IDS * concat_ranges(0, n_blocks)
        checkpoints = positions[block_starts] - np.repeat(bit_offsets[:-1], n_blocks)

        # Sum the codewords starting in each 32-bit word in 64 bits; the low half goes to the next word.
        positions = positions[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[:-1], sizes
        )
        shifted_codes = self._left_aligned[documents.values] >> (positions & 31).view(
            np.uint64
        )
        word_indices = positions >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        sums = np.add.reduceat(shifted_codes, group_starts)
        target_indices = word_indices[group_starts]
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[target_indices] = sums >> np.uint64(32)
        words[target_indices + 1] |= sums.astype(np.uint32)
        encoded = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return Ragged(encoded, byte_offsets), Ragged(
            checkpoints, lengths_to_offsets(n_blocks)
        )

    def decoding_table(self) -> np.ndarray:
        """Build a lookup table from each max-length bit pattern to its first id and code length."""
        entries = (self._ids << _LENGTH_BITS | self._lengths[self._ids]).astype(
            np.uint32
        )
        table = np.repeat(entries, self._patterns)
        return np.pad(table, (0, (1 << self._bits) - len(table)))


def decode(
    table: np.ndarray, encoded: Ragged, checkpoints: Ragged, sizes: np.ndarray
) -> Ragged:
    """Decode documents with token counts ``sizes``, using a `HuffmanCode.decoding_table`."""
    doc_indices = checkpoints.row_numbers
    token_offsets = BLOCK_IDS * concat_ranges(0, checkpoints.lengths)
    block_sizes = np.minimum(sizes[doc_indices] - token_offsets, BLOCK_IDS)
    bit_offsets = 8 * encoded.offsets[doc_indices] + checkpoints.values
    return Ragged(
        decode_blocks(table, encoded.values, bit_offsets, block_sizes),
        lengths_to_offsets(sizes),
    )


def decode_blocks(
    table: np.ndarray, encoded: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Decode the blocks starting at ``bit_offsets`` and return their concatenated token ids."""
    padded = np.pad(encoded, (0, 4))
    windows = np.ndarray(len(encoded) + 1, ">u4", padded, strides=(1,)).astype(
        np.uint32
    )
    index_shift = np.uint32(33 - len(table).bit_length())
    positions = bit_offsets.astype(np.int64)
    entries = np.empty((sizes.max(initial=0), len(sizes)), np.uint32)
    for step_entries in entries:
        lookahead = windows.take(positions >> 3, mode="clip") << (positions & 7).astype(
            np.uint32
        )
        step_entries[:] = table.take(lookahead >> index_shift)
        positions += step_entries & np.uint32((1 << _LENGTH_BITS) - 1)
    return entries.T[np.arange(len(entries)) < sizes[:, None]] >> np.uint32(
        _LENGTH_BITS
    )
