"""A finite-state transducer that counts words, capitals, code points and symbols in one pass over UTF-8 bytes.

A transition table maps each (state, byte) pair to the next state and the emitted events. The state tracks whether the
scan is inside a word and how many continuation bytes are still expected. It depends on at most the last three bytes,
so the input is split into short lanes with a three-byte lookback, and each step is vectorized across all lanes.

Distinct words are counted with a hash table whose matches are verified byte by byte.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cardrisk.llm.arrays import flatten_bytes
from cardrisk.llm.corpus import WHITESPACE
from cardrisk.llm.words import word_hashes

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)

_LANE_BYTES = 61
_LOOKBACK_BYTES = 3
_GRAM_BYTES = 8
# Words up to this length use a vectorized comparison, 8 bytes at a time. Longer words are rare and compared in a loop.
_SHORT_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# States. `_IN_WORD + n` means the current character still needs n continuation bytes.
_BETWEEN_WORDS, _IN_WORD = 0, 1
_NUM_STATES = 2 + _LOOKBACK_BYTES
# Event bit flags.
_WORD_STARTS = 1
_WORD_HAS_ENDED = 2
_CAPITAL = 4
_SYMBOL = 8
_CONTINUES_CHARACTER = 16


def build_transition_table(symbols: str) -> np.ndarray:
    """Build the table that maps `state << 8 | byte` to `next_state << 8 | events`. `symbols` must be ASCII."""
    whitespace_bytes = WHITESPACE.encode()
    symbol_bytes = symbols.encode("ascii")

    def encode_transition(state: int, byte: int) -> int:
        if byte in whitespace_bytes:
            return _BETWEEN_WORDS << 8 | _WORD_HAS_ENDED * (state != _BETWEEN_WORDS)
        if state > _IN_WORD and 0x80 <= byte < 0xC0:
            return (state - 1) << 8 | _CONTINUES_CHARACTER
        remaining_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
        char_flags = _CAPITAL * (ord("A") <= byte <= ord("Z")) | _SYMBOL * (
            byte in symbol_bytes
        )
        return (
            (_IN_WORD + remaining_bytes) << 8
            | _WORD_STARTS * (state == _BETWEEN_WORDS)
            | char_flags
        )

    return np.array(
        [
            encode_transition(state, byte)
            for state in range(_NUM_STATES)
            for byte in range(256)
        ],
        dtype=np.uint16,
    )


def compute_text_counts(texts: pa.Array, table: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each non-null text.

    Words are case-sensitive. A stray byte of invalid UTF-8 counts as one code point.
    """
    data, offsets = flatten_bytes(texts)
    delimited = np.insert(data, offsets[1:], ord(" "))
    bounds = offsets + np.arange(len(offsets))
    events = transduce(delimited, table)

    def find_positions(event: int) -> np.ndarray:
        return np.flatnonzero(events & event > 0)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, bounds))

    word_starts = find_positions(_WORD_STARTS)
    text_ids = np.repeat(np.arange(len(texts)), count_per_text(word_starts))
    inserted = insert_spans(
        delimited.tobytes(), word_starts, find_positions(_WORD_HAS_ENDED), text_ids
    )
    return {
        "n_words": count_per_text(word_starts),
        "n_distinct_words": count_per_text(word_starts[inserted]),
        "n_capitals": count_per_text(find_positions(_CAPITAL)),
        "n_code_points": np.diff(offsets)
        - count_per_text(find_positions(_CONTINUES_CHARACTER)),
        "n_symbols": count_per_text(find_positions(_SYMBOL)),
    }


def transduce(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the event flags for each byte, starting in the `_BETWEEN_WORDS` state."""
    lane_count = len(data) // _LANE_BYTES + 1
    padded = np.pad(
        data,
        (_LOOKBACK_BYTES, lane_count * _LANE_BYTES - len(data)),
        constant_values=ord(" "),
    )
    lanes = sliding_window_view(padded, _LOOKBACK_BYTES + _LANE_BYTES)[::_LANE_BYTES]
    transitions = np.zeros(lane_count, dtype=np.uint16)
    events = np.empty(lanes.T.shape, dtype=np.uint8)
    for step, input_bytes in enumerate(lanes.T):
        transitions = table.take(transitions & 0xFF00 | input_bytes)
        events[step] = transitions
    return events[_LOOKBACK_BYTES:].T.ravel()[: len(data)]


def insert_spans(
    content: bytes, starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Insert byte spans into a hash table and return a mask that selects one span per distinct (text ID, bytes) pair.

    Linear probing is vectorized across all spans. A span that hits an occupied slot is a duplicate only if the
    occupant has the same text ID and bytes; otherwise it probes the next slot. Distinct counts are therefore exact
    despite hash collisions.
    """
    slot_bits = (2 * len(starts) + 1).bit_length()
    hashes = (
        word_hashes(content, starts, ends) + text_ids.astype(np.uint64)
    ) * _HASH_MULTIPLIER
    table = np.full(2**slot_bits, -1, dtype=np.int32)
    inserted = np.zeros(len(starts), dtype=bool)
    pending = np.arange(len(starts))
    slots = (hashes >> np.uint64(64 - slot_bits)).astype(np.int64)
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        occupants = table[slots]
        resolved = occupants == pending
        inserted[pending[resolved]] = True
        hash_matches = np.flatnonzero(
            ~resolved & (hashes[occupants] == hashes[pending])
        )
        probe_ids = pending[hash_matches]
        occupant_ids = occupants[hash_matches]
        resolved[hash_matches] = (
            text_ids[probe_ids] == text_ids[occupant_ids]
        ) & _spans_equal(content, starts, ends, probe_ids, occupant_ids)
        pending = pending[~resolved]
        slots = (slots[~resolved] + 1) % len(table)
    return inserted


def _spans_equal(
    content: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
) -> np.ndarray:
    grams = np.ndarray(len(content), "<u8", content + bytes(_GRAM_BYTES), strides=1)
    own_starts = starts[own]
    other_starts = starts[other]
    lengths = ends[own] - own_starts
    is_equal = lengths == ends[other] - other_starts
    for offset in range(0, _SHORT_WORD_BYTES, _GRAM_BYTES):
        active = np.flatnonzero(is_equal & (lengths > offset))
        excess_bits = (
            8 * np.maximum(offset + _GRAM_BYTES - lengths[active], 0)
        ).astype(np.uint64)
        is_equal[active] = (
            grams[own_starts[active] + offset] ^ grams[other_starts[active] + offset]
        ) << excess_bits == 0
    for i in np.flatnonzero(is_equal & (lengths > _SHORT_WORD_BYTES)):
        is_equal[i] = (
            content[own_starts[i] : own_starts[i] + lengths[i]]
            == content[other_starts[i] : other_starts[i] + lengths[i]]
        )
    return is_equal
