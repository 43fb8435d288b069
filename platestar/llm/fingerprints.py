"""Document fingerprints: a Merkle tree over sections, paragraphs and short pieces.

Pieces are cut after words chosen by their own hash, so an edit changes the pieces it
touches and leaves the others alone.  A paragraph's hash covers its pieces, a
section's its paragraphs and the root its sections.  The root also carries a checksum of
the whole text, 128 bits together: equal roots mean equal texts, and following the branches that differ leads to the edited paragraphs.

A fingerprint is text: the root, the sections, the paragraphs and the pieces, parted
by dots.  A section and a paragraph are written as six characters of hash and four of
child count, a piece as four characters of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from platestar.llm import words

# A piece ends after one word in so many, a section after one paragraph in so many.
PIECE, SECTION = 4, 8

_DIGITS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_", np.uint8)
_VALUES = np.zeros(256, np.int64)
_VALUES[_DIGITS] = np.arange(64)
_SEED = np.uint64(0x9E3779B97F4A7C15)


def _written(values: np.ndarray, width: int) -> np.ndarray:
    """The low bits of each value as ``width`` characters."""
    shifts = np.arange(width, dtype=np.uint64) * np.uint64(6)
    return _DIGITS[(values.astype(np.uint64)[:, None] >> shifts & np.uint64(63)).astype(np.int64)]


def _above(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each run of children; ``first`` tells where the runs start."""
    if not len(hashes):
        return hashes
    size = np.diff(np.append(first, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(first, size)
    return words.mix(np.add.reduceat(words.mix(hashes + (place.astype(np.uint64) + np.uint64(1)) * _SEED), first) + size.astype(np.uint64))


def _fingerprint_chunk(texts: words.Texts) -> Iterator[str]:
    data, limits = texts
    found = words.split(texts)
    lines = np.flatnonzero(data == 10)
    line = np.searchsorted(lines, found.start)
    new_text = np.ones(len(found.text), bool)
    new_text[1:] = found.text[1:] != found.text[:-1]
    new_line = new_text.copy()
    new_line[1:] |= line[1:] != line[:-1]
    new_piece = new_line.copy()
    new_piece[1:] |= found.hash[:-1] % np.uint64(PIECE) == 0
    # A piece reaches to the next one, so that white space counts too.
    piece = np.flatnonzero(new_piece)
    start = np.where(new_text[piece], limits[found.text[piece]], found.start[piece])
    text_of = found.text[piece]
    end = np.append(start[1:], len(data))
    last = np.append(text_of[1:] != text_of[:-1], True) if len(piece) else np.zeros(0, bool)
    end[last] = limits[text_of[last] + 1]
    blank = np.setdiff1d(np.flatnonzero(np.diff(limits)), text_of)  # white space only
    start, end = np.append(start, limits[blank]), np.append(end, limits[blank + 1])
    text_of, opens = np.append(text_of, blank), np.append(new_line[piece], np.ones(len(blank), bool))
    order = np.argsort(start, kind="stable")
    start, end, text_of, opens = start[order], end[order], text_of[order], opens[order]

    pieces = words.hash_stretches(data, start, end)
    paragraph = np.flatnonzero(opens)
    paragraphs, own = _above(pieces, paragraph), text_of[paragraph]
    new_section = np.ones(len(paragraph), bool)
    new_section[1:] = (own[1:] != own[:-1]) | (paragraphs[:-1] % np.uint64(SECTION) == 0)
    section = np.flatnonzero(new_section)
    sections = _above(paragraphs, section)
    in_paragraph, in_section = np.diff(np.append(paragraph, len(pieces))), np.diff(np.append(section, len(paragraph)))
    written = [
        np.concatenate([_written(sections, 6), _written(in_section, 4)], axis=1),
        np.concatenate([_written(paragraphs, 6), _written(in_paragraph, 4)], axis=1),
        _written(pieces, 4),
    ]
    owners = np.arange(len(limits))
    cuts = [np.searchsorted(own[section], owners), np.searchsorted(own, owners), np.searchsorted(text_of, owners)]
    for i in range(len(limits) - 1):
        root = _above(sections[cuts[0][i] : cuts[0][i + 1]], np.zeros(1, np.int64))
        parts = [level[cut[i] : cut[i + 1]].tobytes().decode("ascii") for level, cut in zip(written, cuts, strict=True)]
        whole = hashlib.blake2b(data[limits[i] : limits[i + 1]].tobytes(), digest_size=8).hexdigest()
        yield ".".join([f"{int(root[0]) if len(root) else 0:016x}{whole}", *parts])


def fingerprints(array: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null text has that of an empty one."""
    out: list[str] = []
    for at, upto in words.chunks(array):
        out.extend(_fingerprint_chunk(words.texts_of(array.slice(at, upto - at))))
    return pa.array(out, pa.string())


class Tree(NamedTuple):
    """A fingerprint taken apart: hashes by level, and how many children each node has."""

    root: str
    sections: np.ndarray
    in_section: np.ndarray
    paragraphs: np.ndarray
    in_paragraph: np.ndarray
    pieces: np.ndarray


def _read(text: str, width: int) -> np.ndarray:
    digits = _VALUES[np.frombuffer(text.encode("ascii"), np.uint8)].reshape(-1, width)
    return digits << (np.arange(width) * 6)


def read(fingerprint: str) -> Tree:
    """Take a fingerprint apart."""
    root, sections, paragraphs, pieces = fingerprint.split(".")
    s, p = _read(sections, 10), _read(paragraphs, 10)
    return Tree(root, s[:, :6].sum(1), s[:, 6:].sum(1) >> 36, p[:, :6].sum(1), p[:, 6:].sum(1) >> 36, _read(pieces, 4).sum(1))


def likeness(one: str | None, other: str | None) -> float | None:
    """Share of pieces that two texts have in common: 1 for equal texts, null if one is null."""
    if one is None or other is None:
        return None
    if one.partition(".")[0] == other.partition(".")[0]:
        return 1.0
    a, b = (np.sort(_read(x.rpartition(".")[2], 4).sum(1)) for x in (one, other))
    known, counts = np.unique(a, return_counts=True)
    common = np.minimum(np.searchsorted(b, known, "right") - np.searchsorted(b, known), counts).sum()
    return float(2 * common / max(len(a) + len(b), 1))


def edited_paragraphs(before: str, after: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of the later text that the earlier one lacks.

    Sections that both texts have are passed over without a look at their paragraphs.
    """
    old, new = read(before), read(after)
    if old.root == new.root:
        return []
    ends = np.cumsum(new.in_section)
    known, sections = set(old.paragraphs.tolist()), set(old.sections.tolist())
    changed = [i for i, s in enumerate(new.sections.tolist()) if s not in sections]
    return [p for i in changed for p in range(ends[i] - new.in_section[i], ends[i]) if int(new.paragraphs[p]) not in known]


def _likeness_of(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array(map(likeness, one.to_pylist(), other.to_pylist()), pa.float64())


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column.  Equal texts, and no others, have equal roots."""
    return F.arrow_udf(fingerprints, "string")(text)


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness from 0 to 1 of two fingerprint columns."""
    return F.arrow_udf(_likeness_of, "double")(one, other)
