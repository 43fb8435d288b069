"""Range asymmetric numeral system with static frequencies, over numpy lanes.

A block of symbols is dealt over many lanes, each with a coder state of its own,
so that one array operation codes one symbol of every lane.  The blocks of a
segment share one frequency table and are otherwise independent: a checkpoint per
block tells where it starts, and its checksum guards the decoded ids.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK = 1 << 18
LANES = 2048
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Table(NamedTuple):
    """Symbols in ascending order with frequencies that add up to ``2 ** bits``."""

    symbols: np.ndarray
    frequencies: np.ndarray
    bits: int


class Checkpoint(NamedTuple):
    """Where a block starts: among the symbols and among the payload's bytes."""

    symbol: int
    byte: int
    crc32: int


def make_table(ids: np.ndarray) -> Table:
    """Frequencies of the ids, scaled so that each symbol keeps at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(16, int(len(symbols)).bit_length() + 2)
    size = 1 << bits
    if not len(symbols):
        return Table(symbols.astype("<u4"), counts.astype("<u4"), bits)
    scaled = np.maximum(1, counts * size // counts.sum())
    over = int(scaled.sum()) - size
    if over > 0:  # taken from the frequent ones, in proportion to what they can spare
        spare = scaled - 1
        cut = spare * over // spare.sum()
        scaled -= cut
        order = np.argsort(-scaled)
        scaled[order[: over - int(cut.sum())]] -= 1
    else:
        scaled[np.argmax(scaled)] -= over
    return Table(symbols.astype("<u4"), scaled.astype("<u4"), bits)


def _lanes(n: int) -> int:
    return int(min(LANES, max(1, n // 64)))


def _encode_block(places: np.ndarray, frequency: np.ndarray, before: np.ndarray, bits: int) -> bytes:
    width = _lanes(len(places))
    state = np.full(width, _LOW)
    shift, out = np.uint64(bits), []
    for at in range((len(places) - 1) // width * width, -1, -width):
        symbol = places[at : at + width]
        own, f = state[: len(symbol)], frequency[symbol]
        full = own >= f << np.uint64(63 - bits)
        out.append(own[full].astype("<u4"))
        own[full] >>= _WORD
        whole = own // f
        own[:] = (whole << shift) + (own - whole * f) + before[symbol]
    return state.astype("<u8").tobytes() + np.concatenate(out[::-1]).tobytes()


def encode(ids: np.ndarray, table: Table, block: int = BLOCK) -> tuple[bytes, list[Checkpoint]]:
    """The payload of all blocks and a checkpoint for each."""
    places = np.searchsorted(table.symbols, ids)
    frequency = table.frequencies.astype(np.uint64)
    before = np.cumsum(frequency) - frequency
    parts, marks, size = [], [], 0
    for at in range(0, len(ids), block):
        own = ids[at : at + block]
        marks.append(Checkpoint(at, size, zlib.crc32(own.astype("<u4").tobytes())))
        parts.append(_encode_block(places[at : at + block], frequency, before, table.bits))
        size += len(parts[-1])
    return b"".join(parts), marks


def decode_block(payload: bytes, n: int, table: Table, crc32: int) -> np.ndarray:
    """The ``n`` ids of the block that ``payload`` starts with."""
    return _Decoder(table).block(payload, n, crc32)


class _Decoder:
    def __init__(self, table: Table):
        self.bits = np.uint64(table.bits)
        self.symbols = table.symbols
        frequency = table.frequencies.astype(np.uint64)
        self.place = np.repeat(np.arange(len(frequency), dtype=np.int32), table.frequencies)
        self.frequency = frequency
        self.before = np.cumsum(frequency) - frequency

    def block(self, payload: bytes, n: int, crc32: int) -> np.ndarray:
        width = _lanes(n)
        state = np.frombuffer(payload, "<u8", width).astype(np.uint64)
        words = np.frombuffer(payload, "<u4", offset=8 * width, count=(len(payload) - 8 * width) // 4)
        places, read = np.empty(n, np.int32), 0
        mask = np.uint64((1 << int(self.bits)) - 1)
        for at in range(0, n, width):
            own = state[: min(width, n - at)]
            slot = own & mask
            place = self.place[slot]
            places[at : at + width] = place
            own[:] = self.frequency[place] * (own >> self.bits) + slot - self.before[place]
            short = np.flatnonzero(own < _LOW)
            own[short] = (own[short] << _WORD) | words[read : read + len(short)]
            read += len(short)
        ids = self.symbols[places]
        if (state != _LOW).any() or zlib.crc32(ids.tobytes()) != crc32:
            raise ValueError("a block of token ids is damaged")
        return ids


def decode(payload: bytes, marks: list[Checkpoint], n: int, table: Table) -> np.ndarray:
    """All ids of a segment, block by block."""
    decoder, out = _Decoder(table), [np.zeros(0, "<u4")]
    view = memoryview(payload)
    for mark, after in zip(marks, [*marks, Checkpoint(n, len(payload), 0)][1:], strict=True):
        out.append(decoder.block(view[mark.byte : after.byte], after.symbol - mark.symbol, mark.crc32))
    return np.concatenate(out)
