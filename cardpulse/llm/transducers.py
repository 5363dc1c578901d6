"""State machines for byte-level BPE: encoding bytes to token ids, and decoding bytes to text."""

import marshal
from functools import cache
from itertools import pairwise

import numpy as np

from cardpulse.llm import ragged

#: Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

#: The input alphabet is the 256 byte values plus an end-of-piece symbol.
END, _SYMBOLS = 256, 257

#: Minimum number of unfinished pieces for a vectorised step.
_MIN_VECTORIZED_BATCH = 16


class _IntegerHashTable:
    """Hash table of non-negative integers with vectorised lookups, using a third of the memory of a dict."""

    def __init__(self):
        self._start_empty(bits=16)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._entries[self._slots(keys), 1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. The keys must be distinct and not already present."""
        while 2 * (self.size + len(keys)) > len(self._entries):
            old_entries = self._entries[self._entries[:, 0] >= 0]
            self._start_empty(self._bits + 1)
            self.add(*old_entries.T)
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._entries[slots] = np.column_stack([keys, values])
            collided = self._entries[slots, 0] != keys
            keys, values = keys[collided], values[collided]

    def _start_empty(self, bits: int) -> None:
        self.size, self._bits, self._entries = (
            0,
            bits,
            np.full((1 << bits, 2), -1, np.int64),
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's current slot or insertion slot by linear probing."""
        slots = (
            keys.astype(np.uint64) * ragged.GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
        unresolved = np.arange(len(keys))
        while len(unresolved):
            slot_keys = self._entries[slots[unresolved], 0]
            unresolved = unresolved[(slot_keys != keys[unresolved]) & (slot_keys >= 0)]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._entries)
        return slots


class MergeTransducer:
    """BPE as a deterministic finite-state transducer whose transitions are built lazily.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
    the same two tokens. The merges therefore define a nondeterministic transducer that consumes a token's bytes and
    may complete it whenever it is compatible with the previous token. Each path is a *hypothesis*: a sequence of
    completed tokens plus a prefix of the next. A deterministic state is the set of active hypotheses, and a transition
    emits their longest common token prefix. A hypothesis is pruned once its pending bytes are no longer a prefix of
    any token, so the lookahead depends on the vocabulary and not on the length of the text.

    Once the table exceeds ``max_transitions``, the next batch resets it. This bounds memory without affecting results.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 1_000_000):
        self._ranks = ranks
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pieces, returning the token ids and each piece's offsets into them."""
        if self._transitions.size > self._max_transitions:
            self._forget()
        symbols = np.insert(data.astype(np.int16), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        path = np.zeros(len(symbols), np.int64)
        positions = offsets[:-1]
        states = np.zeros(len(offsets) - 1, np.int64)
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            current_symbols = symbols[positions]
            path[positions] = transitions = self._look_up(
                states * _SYMBOLS + current_symbols
            )
            positions = positions[current_symbols != END] + 1
            states = _target_state(transitions[current_symbols != END])
        for start, state in zip(positions.tolist(), states.tolist(), strict=True):
            stop = offsets[np.searchsorted(offsets, start, "right")]
            path[start:stop] = self._walk(state, symbols[start:stop].tolist())
        ids, counts = self._output(path)
        return ids, ragged.lengths_to_offsets(ragged.segment_sums(counts, offsets))

    def feed(self, state: int, symbol: int) -> tuple[int, list[int]]:
        """Consume one byte or ``END`` in ``state`` (initially 0), returning the next state and the emitted ids."""
        path = self._walk(state, [symbol])
        return _target_state(path[0]), self._output(np.array(path))[0].tolist()

    def _walk(self, state: int, symbols: list[int]) -> list[int]:
        path = []
        get_transition = cache(lambda key: self._look_up(np.array([key])).item())
        for symbol in symbols:
            path.append(get_transition(state * _SYMBOLS + symbol))
            state = _target_state(path[-1])
        return path

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the transition for each (state, symbol) key, building and caching any that are missing."""
        transitions = self._transitions.get(keys)
        if len(missing := np.flatnonzero(transitions < 0)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_transitions = np.fromiter(
                map(self._build, new_keys.tolist()), np.int64, len(new_keys)
            )
            self._transitions.add(new_keys, new_transitions)
            transitions[missing] = new_transitions[inverse]
        return transitions

    def _build(self, key: int) -> int:
        """Build a bit-packed transition: the target state, then the offset and count of its ids in ``_emitted``."""
        target, ids = self._determinise(*divmod(key, _SYMBOLS))
        start = len(self._emitted) // ID_BYTES
        self._emitted += ids
        return target << 38 | start << 10 | len(ids) // ID_BYTES

    def _output(self, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = transitions & (1 << 10) - 1
        emitting = np.flatnonzero(counts)
        starts = transitions[emitting] >> 10 & (1 << 28) - 1
        return (
            np.frombuffer(self._emitted, "<u4")[
                ragged.concat_ranges(starts, counts[emitting])
            ],
            counts,
        )

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute the target state and emitted ids. A state's first hypothesis applies if the piece ends there."""
        hypotheses = marshal.loads(self._states[state])
        if symbol == END:
            return 0, hypotheses[0][0]
        byte, final_ids, active = bytes([symbol]), None, []
        for ids, prefix in hypotheses:
            prefix += byte
            if prefix in self._unfinished:
                active.append((ids, prefix))
            if (
                final_ids is None
                and (token_id := self._ids.get(prefix))
                and self._fits(ids[-ID_BYTES:], token_id)
            ):
                final_ids = ids + token_id
        common_ids = final_ids
        for ids, _ in active:
            while not ids.startswith(common_ids):
                common_ids = common_ids[:-ID_BYTES]
        next_hypotheses = [
            (ids[len(common_ids) :], prefix)
            for ids, prefix in [(final_ids, b""), *active]
        ]
        return self._number(next_hypotheses), common_ids

    def _fits(self, prev_id: bytes, token_id: bytes) -> bool:
        """Check whether BPE can emit ``token_id`` right after ``prev_id``, or first if ``prev_id`` is empty."""
        if (is_compatible := self._neighbours.get(prev_id + token_id)) is None:
            expected = [
                self._tokens[packed_id]
                for packed_id in (prev_id, token_id)
                if packed_id
            ]
            is_compatible = self._neighbours[prev_id + token_id] = (
                self._merged(b"".join(expected)) == expected
            )
        return is_compatible

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply standard BPE: repeatedly merge the pair with the lowest rank, taking the leftmost on ties."""
        get_rank = self._ranks.get
        no_merge_rank = 1 << 8 * ID_BYTES
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [
            get_rank(left + right, no_merge_rank) for left, right in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge_rank)
        return parts

    def _number(self, hypotheses: list[tuple[bytes, bytes]]) -> int:
        # Marshal version 2 serialises equal values to identical bytes, using a fifth of the objects' memory.
        serialized = marshal.dumps(hypotheses, 2)
        state_id = self._numbers.setdefault(serialized, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized)
        return state_id

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._transitions = _IntegerHashTable()
        self._neighbours: dict[bytes, bool] = {}
        self._emitted = bytearray()
        self._number([(b"", b"")])


def _target_state(transition):
    return transition >> 38


#: Well-formed UTF-8 per the Unicode standard: maps each state to its valid byte ranges and their target states.
_UTF8_RANGES = {
    "ready": [
        (0x00, 0x7F, "ready"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, "ready")],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}
_UTF8_TRANSITIONS = {
    (state, byte): target
    for state, ranges in _UTF8_RANGES.items()
    for low, high, target in ranges
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers characters split across token boundaries.

    Ill-formed bytes are replaced with U+FFFD, at the same positions regardless of how the input is chunked.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete trailing sequence."""
        data = self._held + data
        # UTF-8 is self-synchronising and at most three bytes can be pending, so the last three determine the state.
        state, n_pending = "ready", 0
        for byte in data[-3:]:
            if (state, byte) not in _UTF8_TRANSITIONS:
                state, n_pending = "ready", 0
            state = _UTF8_TRANSITIONS.get((state, byte), "ready")
            n_pending = 0 if state == "ready" else n_pending + 1
        n_complete = len(data) - n_pending
        self._held = data[n_complete:]
        return data[:n_complete].decode("utf-8", "replace")

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the stream ends mid-character and an empty string otherwise."""
        buffered, self._held = self._held, b""
        return "\ufffd" if buffered else ""
