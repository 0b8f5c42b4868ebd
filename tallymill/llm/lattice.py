"""Segmentation lattices for a unigram model over a fixed vocabulary of subword pieces.

The words of a batch are stored in one trie. A segmentation is a path of pieces from the root to
a word's terminal node, so results for a prefix are shared by all words that begin with it.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallymill.llm.support.ragged import Ragged, lengths_to_offsets
from tallymill.llm.support.words import Words

# Longer runs without a space are split into several pre-tokens to bound the trie depth.
MAX_PRE_TOKEN_CHARS = 128

_WORD_START = "▁"
_FALLBACK_PENALTY = 10.0
_PRE_TOKEN_PATTERN = re.compile(f".{{1,{MAX_PRE_TOKEN_CHARS}}}", re.DOTALL)


class Vocabulary:
    """Subword pieces, stored as bytes, and their log probabilities. A space marks a word start.

    Missing single bytes are added as low-probability pieces (byte fallback), so that every word
    has a segmentation.
    """

    def __init__(self, log_probs: Mapping[bytes, float]):
        fallback_score = min(log_probs.values()) - _FALLBACK_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)} | dict(
            log_probs
        )
        self.pieces = list(piece_scores)
        self.log_probs = np.array(list(piece_scores.values()))

        # Build a trie of the reversed pieces, with transitions keyed by state and byte.
        transitions: dict[int, int] = {}
        final_states = []
        for piece in self.pieces:
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        self._steps, self._next_states = map(
            np.array, zip(*sorted(transitions.items()))
        )
        self._piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_of_state[final_states] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the vocabulary of a SentencePiece model, without any training.

        A unigram model's scores are its log probabilities. A BPE model's scores are integers
        that only rank the pieces, so probabilities are derived from the ranks using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        pieces = (model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids)
        return cls(dict(zip(pieces, scores)))

    def __len__(self) -> int:
        return len(self.pieces)

    def prepend(self, states: np.ndarray, bytes_: np.ndarray) -> tuple[np.ndarray, ...]:
        """Prepend a byte to each piece suffix in ``states``; state 0 is the empty suffix.

        Return the indices where the result is still a valid suffix, their new states, and their
        piece IDs (-1 if the suffix is not a complete piece).
        """
        keys = states << 8 | bytes_
        positions = np.minimum(np.searchsorted(self._steps, keys), len(self._steps) - 1)
        matched = np.flatnonzero(self._steps[positions] == keys)
        states = self._next_states[positions[matched]]
        return matched, states, self._piece_of_state[states]


def pre_tokenize(words: Words) -> Words:
    """Prefix each word with a space and split any that exceed `MAX_PRE_TOKEN_CHARS`."""
    prefixed = Words(pc.binary_replace_slice(words.distinct, 0, 0, " "), words.codes)
    if not np.any(pc.utf8_length(prefixed.distinct).to_numpy() > MAX_PRE_TOKEN_CHARS):
        return prefixed
    return prefixed.split(
        lambda distinct: pa.array(map(_PRE_TOKEN_PATTERN.findall, distinct.to_pylist()))
    )


class Lattice:
    """A trie of distinct pre-tokens, with an edge wherever a piece connects two nodes.

    Nodes are ordered by depth and edges by end node, so each depth is one vectorised dynamic
    programming step. Likelihoods and lengths have one element per pre-token.
    """

    def __init__(self, pre_tokens: pa.Array, vocabulary: Vocabulary):
        parents, labels, self._depth_starts, self._terminals = _build_trie(
            Ragged.from_bytes(pre_tokens)
        )
        self.nodes = len(parents)
        self._origins, self._ends, self._pieces = _build_edges(
            parents, labels, vocabulary
        )
        self._first_edge = np.searchsorted(self._ends, np.arange(self.nodes + 1))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each pre-token's log likelihood, marginalised over all segmentations."""
        return self._forward(log_probs)[self._terminals]

    def best_lengths(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the number of pieces in each Viterbi segmentation; ties go to the shortest."""
        scores = np.zeros(self.nodes)
        lengths = np.zeros(self.nodes, np.int64)
        for nodes, edges, edge_offsets in self._depths():
            origins = self._origins[edges]
            path_scores = scores[origins] + log_probs[self._pieces[edges]]
            scores[nodes] = np.maximum.reduceat(path_scores, edge_offsets)
            candidate_lengths = np.where(
                path_scores == scores[self._ends[edges]], lengths[origins], self.nodes
            )
            lengths[nodes] = np.minimum.reduceat(candidate_lengths, edge_offsets) + 1
        return lengths[self._terminals]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        forward = self._forward(log_probs)
        edge_probs = np.exp(
            forward[self._origins] + log_probs[self._pieces] - forward[self._ends]
        )
        visits = np.bincount(self._terminals, word_counts, self.nodes)
        for _, edges, _ in reversed(list(self._depths())):
            np.add.at(
                visits,
                self._origins[edges],
                edge_probs[edges] * visits[self._ends[edges]],
            )
        return np.bincount(
            self._pieces, edge_probs * visits[self._ends], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        scores = np.zeros(self.nodes)
        for nodes, edges, edge_offsets in self._depths():
            path_scores = scores[self._origins[edges]] + log_probs[self._pieces[edges]]
            scores[nodes] = np.maximum.reduceat(path_scores, edge_offsets)
            scaled_probs = np.exp(path_scores - scores[self._ends[edges]])
            scores[nodes] += np.log(np.add.reduceat(scaled_probs, edge_offsets))
        return scores

    def _depths(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the nodes, incoming edges and per-node edge offsets at each depth."""
        for start, end in pairwise(self._depth_starts[1:]):
            offsets = self._first_edge[start : end + 1]
            yield slice(start, end), slice(offsets[0], offsets[-1]), offsets[
                :-1
            ] - offsets[0]


def _build_trie(words: Ragged) -> tuple[np.ndarray, ...]:
    """Return node parents, node byte labels, each depth's first node and each word's last node."""
    lengths = words.lengths
    word_nodes = np.zeros(len(words), np.int64)
    levels, num_nodes = [np.zeros(1, np.int64)], 1
    active = np.arange(len(words))
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        transitions = (
            word_nodes[active] << 8 | words.values[words.offsets[active] + depth]
        )
        level, inverse = np.unique(transitions, return_inverse=True)
        word_nodes[active] = num_nodes + inverse
        num_nodes += len(level)
        levels.append(level)
    transitions = np.concatenate(levels)
    depth_starts = lengths_to_offsets([len(level) for level in levels])
    return transitions >> 8, transitions.astype(np.uint8), depth_starts, word_nodes


def _build_edges(
    parents: np.ndarray, labels: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return edge origins, ends and pieces by walking up from each node while a piece can match."""
    origins = ends = np.arange(1, len(parents))
    states = np.zeros(len(ends), np.int64)
    edge_chunks = [(ends[:0],) * 3]
    while len(ends):
        matched, states, pieces = vocabulary.prepend(states, labels[origins])
        origins = parents[origins[matched]]
        ends = ends[matched]
        is_piece, below_root = pieces >= 0, origins > 0
        edge_chunks.append((origins[is_piece], ends[is_piece], pieces[is_piece]))
        origins = origins[below_root]
        ends = ends[below_root]
        states = states[below_root]
    columns = [np.concatenate(parts) for parts in zip(*edge_chunks)]
    sort_order = np.argsort(columns[1], kind="stable")
    return [column[sort_order] for column in columns]
