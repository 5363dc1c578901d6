"""Subword segmentation lattices for batches of words, with forward-backward inference."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cardpulse.llm import ragged

#: Words up to this length are processed as a batch. Longer words are processed individually, in chunks of this size.
STRETCH_BYTES = 1_024

_STOP = 256


class PieceTrie:
    """A double-array trie: the child of ``node`` for ``byte`` is ``base[node] + byte`` if ``parent[child] == node``."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece) + 1)
        }
        nodes, bases, next_free = {b"": 0}, {}, _STOP + 1
        for parent_prefix, children in groupby(
            sorted(sorted(prefixes), key=len), lambda prefix: prefix[:-1]
        ):
            children = list(children)
            base = bases[nodes[parent_prefix]] = next_free - children[0][-1]
            nodes.update({child: base + child[-1] for child in children})
            next_free = base + children[-1][-1] + 1
        self.n_pieces = len(pieces)
        self.longest = max(map(len, pieces))
        self.base, self.parent, self.piece = (
            np.full(next_free + _STOP + 1, fill, np.int32) for fill in (0, -1, -1)
        )
        self.base[list(bases)] = list(bases.values())
        self.parent[[nodes[child] for child in prefixes]] = [
            nodes[child[:-1]] for child in prefixes
        ]
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each piece length from 1, yield the length, the ``starts`` with a match, and the matching piece ids."""
        node, length = np.zeros(len(starts), np.int64), 0
        while len(starts) and length < self.longest:
            child = self.base[node].astype(np.int64) + symbols[length:][starts]
            valid = np.flatnonzero(self.parent[child] == node)
            starts = starts[valid]
            node = child[valid]
            length = length + 1
            piece_ids = self.piece[node]
            edges = np.flatnonzero(piece_ids >= 0)
            yield length, starts[edges], piece_ids[edges].astype(np.int64)


class Lattice:
    """A segmentation graph with a node at each byte boundary of a word and an edge for each matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        self._is_short = pc.binary_length(words).to_numpy() <= STRETCH_BYTES
        self._short = _ShortWordLattice(words.filter(self._is_short), trie)
        self._long = {
            i: _LongWordLattice(words[i].as_buffer(), trie)
            for i in np.flatnonzero(~self._is_short)
        }

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each model (a row of piece log-probabilities)."""
        piece_log_probs = np.ascontiguousarray(log_probabilities.T)
        scores = np.empty((len(self._is_short), len(log_probabilities)))
        scores[self._is_short] = self._short.log_likelihoods(piece_log_probs)
        for i, lattice in self._long.items():
            scores[i] = lattice.log_likelihood(piece_log_probs)
        return scores

    def expected_counts(
        self, log_probabilities: np.ndarray, model_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per model. Word ``i`` occurs ``weights[i]`` times under ``model_ids[i]``."""
        counts = self._short.expected_counts(
            log_probabilities, model_ids[self._is_short], weights[self._is_short]
        )
        for i, lattice in self._long.items():
            counts[model_ids[i]] += weights[i] * lattice.expected_counts(
                log_probabilities[model_ids[i]]
            )
        return counts


class _LongWordLattice:
    """Lattice for one long word, evaluated node by node in chunks that overlap by the maximum piece length."""

    def __init__(self, word: pa.Buffer, trie: PieceTrie):
        self._data = np.frombuffer(word, np.uint8)
        self._trie = trie

    def log_likelihood(self, piece_log_probs: np.ndarray) -> np.ndarray:
        for _, forward in self._forward(piece_log_probs):
            total = forward[-1]
        return total

    def expected_counts(self, piece_log_probs: np.ndarray) -> np.ndarray:
        overlap = self._trie.longest
        counts = np.zeros(len(piece_log_probs))
        carry = np.r_[np.zeros(overlap - 1), 1.0]
        for start, forward in reversed(list(self._forward(piece_log_probs))):
            piece_ids, weights = self._edges(start, piece_log_probs)
            width = piece_ids.shape[1]
            flow = np.r_[np.zeros(len(piece_ids)), carry]
            edge_probs = np.exp(
                sliding_window_view(forward[overlap - width : -1], width)
                + weights
                - forward[overlap:, None]
            )
            for node in reversed(range(overlap, len(flow))):
                flow[node - width : node] += flow[node] * edge_probs[node - overlap]
            np.add.at(counts, piece_ids, flow[overlap:, None] * edge_probs)
            carry = flow[:overlap]
        return counts

    def _forward(self, piece_log_probs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start offset and forward log-probabilities, including the carried-over nodes."""
        overlap = self._trie.longest
        forward = np.full((overlap, *piece_log_probs.shape[1:]), -np.inf)
        forward[-1] = 0
        for start in range(0, len(self._data), STRETCH_BYTES):
            _, weights = self._edges(start, piece_log_probs)
            forward = np.concatenate([forward[-overlap:], np.empty_like(weights[:, 0])])
            for node, incoming_weights in enumerate(weights, overlap):
                forward[node] = np.logaddexp.reduce(
                    forward[node - len(incoming_weights) : node] + incoming_weights
                )
            yield start, forward

    def _edges(
        self, start: int, piece_log_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and log-probabilities of the pieces ending at each byte of a chunk, longest first.

        Lengths with no matching piece get id -1 and log-probability ``-inf``.
        """
        lookback = min(start, self._trie.longest)
        symbols = np.append(
            self._data[start - lookback : start + STRETCH_BYTES].astype(np.int16), _STOP
        )
        matches = list(self._trie.matches(symbols, np.arange(len(symbols))))
        ids_by_end = np.full((len(symbols) - 1, len(matches)), -1)
        for length, sources, matched_ids in matches:
            ids_by_end[sources + length - 1, -length] = matched_ids
        piece_ids = ids_by_end[lookback:]
        weights = piece_log_probs[piece_ids]
        weights[piece_ids < 0] = -np.inf
        return piece_ids, weights


class _ShortWordLattice:
    """Vectorised lattice for a batch of words, with edges grouped by end position within the word and by length.

    Edges in a group never share a node, so the forward and backward passes can process a whole group at once.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = ragged.flat_bytes(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _STOP)
        node_offsets = offsets + np.arange(len(offsets))
        self._last = node_offsets[1:] - 1
        self._word = ragged.segment_ids(node_offsets)

        depth = (np.arange(len(symbols)) - node_offsets[self._word]).astype(np.int16)
        groups = {}
        for length, sources, piece_ids in trie.matches(
            symbols, np.argsort(depth, kind="stable")
        ):
            bounds = np.flatnonzero(
                np.diff(depth[sources], prepend=-1, append=-1)
            ).tolist()
            for low, high in zip(bounds, bounds[1:]):
                groups[int(depth[sources[low]]) + length, length] = (
                    sources[low:high],
                    piece_ids[low:high],
                )
        self._groups = [
            (*groups[end, length], length) for end, length in sorted(groups)
        ]

    def log_likelihoods(self, piece_log_probs: np.ndarray) -> np.ndarray:
        return self._forward(
            lambda _, piece_ids: piece_log_probs.take(piece_ids, axis=0),
            piece_log_probs.shape[1],
        )[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, model_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        row_offsets = (model_ids * log_probabilities.shape[1])[self._word]
        flat_log_probs = log_probabilities.ravel()
        forward = self._forward(
            lambda sources, piece_ids: flat_log_probs[row_offsets[sources] + piece_ids]
        )
        # Backward pass: distribute each node's expected count over its incoming edges.
        flow = np.zeros(len(forward))
        counts = np.zeros(len(flat_log_probs))
        flow[self._last] = weights
        for sources, piece_ids, length in reversed(self._groups):
            indices = row_offsets[sources] + piece_ids
            edge_flow = flow[length:][sources] * np.exp(
                forward[sources] + flat_log_probs[indices] - forward[length:][sources]
            )
            flow[sources] += edge_flow
            np.add.at(counts, indices, edge_flow)
        return counts.reshape(log_probabilities.shape)

    def _forward(self, get_edge_weights, *model_shape: int) -> np.ndarray:
        """Return each node's forward log-probability: the log of the total probability of all paths to it."""
        forward = np.zeros((len(self._word), *model_shape))
        for sources, piece_ids, length in self._groups:
            total = forward.take(sources, axis=0) + get_edge_weights(sources, piece_ids)
            # Every byte is a piece, so the first edge into each node has length 1.
            if length > 1:
                previous = forward[length:].take(sources, axis=0)
                total = np.maximum(total, previous) + np.log(
                    1 + np.exp(-np.abs(total - previous))
                )
            forward[length:][sources] = total
        return forward
