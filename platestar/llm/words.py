"""Word splitting and hashing over whole Arrow string arrays.

A word is a run of bytes other than space and the five ASCII control spaces
(tab to carriage return); a plain word is a run of letters, digits and characters
beyond ASCII.  Texts are handled as one byte buffer, a bounded stretch of bytes at a
time, so the memory in use does not follow the length of a text and no Python object
is made per word.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text whose words are hashed together.
STRETCH = 1 << 20
# Longer words are hashed on their own: the sums below are weak for long repetitive ones.
LONG_WORD = 128
# Bytes of text that callers should handle at a time.
CHUNK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes outside plain words: ASCII without digits and letters.
SIGNS = np.arange(256) < 0x80
SIGNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_BASE, STRETCH + LONG_WORD)
_DOWN = _powers(_INVERSE, STRETCH + LONG_WORD)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Texts(NamedTuple):
    """UTF-8 bytes of several texts and their limits inside the buffer."""

    data: np.ndarray
    limits: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.limits)


class Words(NamedTuple):
    """Words of several texts, in order: the text each belongs to, its limits and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def texts_of(array: pa.Array | pa.ChunkedArray) -> Texts:
    """The buffer behind a string column; nulls count as empty texts."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
        if isinstance(array, pa.ChunkedArray):
            array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = array.cast(pa.large_string()).fill_null("")
    _, offsets, data = array.buffers()
    if not len(array) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64))
    limits = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    return Texts(np.frombuffer(data, np.uint8)[limits[0] : limits[-1]], limits - limits[0])


def chunks(array: pa.Array | pa.ChunkedArray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``size`` bytes of text (one longer text stands alone)."""
    limits = texts_of(array).limits
    at = 0
    while at < len(limits) - 1:
        upto = int(np.searchsorted(limits, limits[at] + size, "right")) - 1
        upto = max(upto, at + 1)
        yield at, upto
        at = upto


def count_between(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    places = np.flatnonzero(flags)
    return np.diff(np.searchsorted(places, limits))


def lowered(texts: Texts) -> Texts:
    """The texts with A to Z in lower case."""
    return Texts(_LOWER[texts.data], texts.limits)


def runs(inside: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of every run of bytes that are ``inside``; runs end where their text does."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = limits[1:-1][limits[1:-1] < len(inside)]
    first[edges] |= inside[edges]
    start = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    last[before] |= inside[before]
    end = np.flatnonzero(last) + 1
    return np.searchsorted(limits, start, "right") - 1, start, end


def split(texts: Texts, apart: np.ndarray = _SPACE) -> Words:
    """All words of the texts, told apart by the bytes flagged in ``apart``.

    Equal words have equal hashes wherever they stand.
    """
    text, start, end = runs(~apart[texts.data], texts.limits)
    return Words(text, start, end, hash_stretches(texts.data, start, end))


def hash_stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes; stretches stand in order."""
    out = np.empty(len(start), np.uint64)
    for i in np.flatnonzero(end - start > LONG_WORD):
        digest = hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    short = np.flatnonzero(end - start <= LONG_WORD)
    s, e = start[short], end[short]
    at = 0
    while at < len(s):
        upto = int(np.searchsorted(s, s[at] + STRETCH))
        origin, stop = s[at], e[upto - 1]
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(_BYTE[data[origin:stop]] * _UP[: stop - origin], out=sums[1:])
        a, b = s[at:upto] - origin, e[at:upto] - origin
        out[short[at:upto]] = mix((sums[b] - sums[a]) * _DOWN[a])
        at = upto
    return out


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> np.uint32(1)), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of each stretch of bytes, going on from the checksum ``before`` it."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    at, size = start[order], size[order]
    crc = ~np.broadcast_to(np.asarray(before, np.uint32), size.shape)[order]
    n_long = int(np.searchsorted(-size, -LONG_WORD))
    for i in range(n_long):
        crc[i] = ~np.uint32(zlib.crc32(data[at[i] : at[i] + size[i]], int(~crc[i])))
    # Longest first, so that the stretches with a byte left always stand together.
    left = np.searchsorted(-size, -np.arange(LONG_WORD)) if len(size) else []
    for step, upto in enumerate(left):
        if upto <= n_long:
            break
        part = crc[n_long:upto]
        crc[n_long:upto] = _CRC[(part ^ data[at[n_long:upto] + step]) & np.uint32(0xFF)] ^ (part >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the index of its first word."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for j in range(width):
        hashes *= np.uint64(_BASE)
        hashes += words.hash[j : j + n]
    whole = np.flatnonzero(words.text[:n] == words.text[width - 1 :])
    return mix(hashes[whole]), whole
