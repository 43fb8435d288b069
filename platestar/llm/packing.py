"""Pack token sequences under several limits at once.

Examples ask for tokens, segments and loss-bearing tokens; a sequence offers a
limited amount of each.  Placing them is vector bin packing.  The dot-product
heuristic fills one sequence at a time with the example whose demand points most
nearly along what the sequence has left.  Instruction examples stay whole.
Documents may be cut: full sequences come straight from long documents, the rest
is placed by the heuristic, and what a sequence still lacks is cut from the next
document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platestar.llm import tokens

LENGTH = 1024
# Segments of one sequence; each costs a boundary in the attention mask.
SEGMENTS = 256
# Examples that the heuristic chooses among.
POOL = 1024
END_ID = 0

PIECES = (
    "doc_id {key}, start LONG, length LONG, ids_crc32 LONG, doc_tokens LONG, "
    "sequence_id LONG, offset LONG, padded_length LONG"
)


class Limits(NamedTuple):
    """What one sequence offers."""

    tokens: int = LENGTH
    segments: int = SEGMENTS
    loss_tokens: int = LENGTH


def best_fit(room: np.ndarray, demands: np.ndarray, limits: np.ndarray) -> int:
    """Index of the fitting demand with the largest dot product with the room, or -1."""
    fits = np.flatnonzero((demands <= room).all(axis=1))
    if not len(fits):
        return -1
    return int(fits[np.argmax((demands[fits] / limits) @ (room / limits))])


def pack_examples(demands: np.ndarray, limits: Limits = Limits()) -> list[list[int]]:
    """Place whole examples (rows of tokens, segments, loss tokens); each list is one sequence.

    An example above a limit stands alone in a sequence of its own.
    """
    bounds = np.array(limits, float)
    free = np.arange(len(demands))
    demands = np.asarray(demands, float).reshape(-1, len(bounds))
    out: list[list[int]] = [[int(i)] for i in np.flatnonzero((demands > bounds).any(axis=1))]
    free = np.flatnonzero((demands <= bounds).all(axis=1))
    while len(free):
        pool, room, chosen = free[:POOL], bounds.copy(), []
        while len(pool) and (at := best_fit(room, demands[pool], bounds)) >= 0:
            chosen.append(int(pool[at]))
            room = room - demands[pool[at]]
            pool = np.delete(pool, at)
        free = np.concatenate([pool, free[POOL:]])
        out.append(chosen)
    return out


class Piece(NamedTuple):
    """A stretch of one document that lies in one sequence."""

    key: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Packs a stream of documents that may be cut; holds ``POOL`` short pieces at most."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self._bounds = np.array(limits, float)
        self._pool: list[Piece] = []
        self._sizes = np.zeros(0, np.int64)

    def _demands(self) -> np.ndarray:
        return np.stack([self._sizes, np.ones(len(self._sizes), np.int64), self._sizes], axis=1)

    def _take(self, at: int) -> Piece:
        self._sizes = np.delete(self._sizes, at)
        return self._pool.pop(at)

    def _put(self, piece: Piece) -> None:
        self._pool.append(piece)
        self._sizes = np.append(self._sizes, len(piece.ids))

    def add(self, key: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Take in a document; yields the sequences that became full."""
        full = len(ids) // self.limits.tokens * self.limits.tokens
        for at in range(0, full, self.limits.tokens):
            yield [Piece(key, at, ids[at : at + self.limits.tokens], len(ids))]
        if full < len(ids):
            self._put(Piece(key, full, ids[full:].copy(), len(ids)))
        while len(self._pool) >= POOL:
            yield self._fill()

    def _fill(self) -> list[Piece]:
        """One sequence from the pool, filled up by cutting the largest piece that is left."""
        room, chosen = self._bounds.copy(), []
        while room[0] > 0 and (at := best_fit(room, self._demands(), self._bounds)) >= 0:
            chosen.append(self._take(at))
            room = room - [len(chosen[-1].ids), 1, len(chosen[-1].ids)]
        gap = int(min(room[0], room[2]))
        if gap and room[1] >= 1 and self._pool:
            key, start, ids, n = self._take(int(np.argmax(self._sizes)))
            chosen.append(Piece(key, start, ids[:gap], n))
            self._put(Piece(key, start + gap, ids[gap:], n))
        return chosen

    def finish(self) -> Iterator[list[Piece]]:
        """The remaining sequences.  The last tokens go to sequences with a power of two as length."""
        while self._pool:
            chosen = self._fill()
            n = sum(len(p.ids) for p in chosen)
            if n & (n - 1) and not self._pool:
                keep, at = 1 << (n.bit_length() - 1), 0
                for i, (key, start, ids, total) in enumerate(chosen):
                    if at + len(ids) > keep:
                        cut = keep - at
                        rest = [Piece(key, start + cut, ids[cut:], total), *chosen[i + 1 :]]
                        chosen = [*chosen[:i], *([Piece(key, start, ids[:cut], total)] if cut else [])]
                        for piece in rest:
                            self._put(piece)
                        break
                    at += len(ids)
            yield chosen


def padded(length: int, limit: int = LENGTH) -> int:
    """Length that a sequence is padded to: its own at a power of two, else the full one."""
    return length if length and not length & (length - 1) else limit


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, limits: Limits = Limits(), end_id: int = END_ID, key: str = "doc_id"
) -> DataFrame:
    """Tokenise all documents and pack them; returns one row per piece.

    ``start`` counts the document's ids before the piece, ``offset`` those before
    it in its sequence.  Each document ends with ``end_id``, so a null or empty text
    gives one id.  Every partition packs its own rows, which needs no shuffle and
    leaves less than one sequence per partition short; ``sequence_id`` tells the
    partition and the sequence in it.  Repeated rows are packed as often as they
    occur, other columns of ``docs`` are ignored, and an empty table gives no rows.
    """
    path = tokens.vocabulary_path(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = tokens.encoder(path)
        packer = Packer(limits)
        sequence = TaskContext.get().partitionId() << 40
        end = np.array([end_id], encoder.dtype)
        rows: list[tuple] = []

        def note(pieces: list[Piece]) -> None:
            nonlocal sequence
            size, offset = padded(sum(len(p.ids) for p in pieces), limits.tokens), 0
            for p in pieces:
                crc = zlib.crc32(p.ids.astype("<u4").tobytes())
                rows.append((p.key, p.start, len(p.ids), crc, p.doc_tokens, sequence, offset, size))
                offset += len(p.ids)
            sequence += 1

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for pieces in packer.add(doc, np.concatenate([encoder.ids(text.as_py()), end])):
                    note(pieces)
                if len(rows) >= 10_000:
                    yield _batch(rows, schema)
                    rows.clear()
        for pieces in packer.finish():
            note(pieces)
        yield _batch(rows, schema)

    wanted = docs.select(F.col(key).alias("doc_id"), "text")
    ddl = PIECES.format(key=wanted.schema["doc_id"].dataType.simpleString())
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], ddl).schema)
    return wanted.mapInArrow(pack, ddl)


EXAMPLES = "tokens LONG, segments LONG, loss_tokens LONG"


def count_examples(turns: DataFrame, key: str = "conv_id", vocabulary: str | None = None, answers: str = "assistant") -> DataFrame:
    """One instruction example per conversation: its ``tokens``, ``segments`` (turns) and ``loss_tokens``.

    Each turn (``role``, ``text``) ends with one more token; only answers bear loss.  Turns are
    counted where they lie and summed per conversation, so none is ever gathered.  Turns
    without a key form one example.
    """
    path = tokens.vocabulary_path(vocabulary)

    def count(array: pa.Array) -> pa.Array:
        encoder = tokens.encoder(path)
        return pa.array([len(encoder.ids(text.as_py())) + 1 for text in array], pa.int64())

    counted = turns.select(F.col(f"`{key}`").alias(key), "role", F.arrow_udf(count, "bigint")("text").alias("_n"))
    loss = F.sum(F.when(F.col("role") == answers, F.col("_n")).otherwise(0))
    return counted.groupBy(key).agg(F.sum("_n").alias("tokens"), F.count("*").alias("segments"), loss.alias("loss_tokens"))


def pack_whole_examples(examples: DataFrame, limits: Limits = Limits(), key: str = "conv_id") -> DataFrame:
    """Place whole examples under all limits at once; adds ``sequence_id`` and ``offset`` (tokens before it there).

    ``examples`` holds the key and the columns of ``count_examples``.  Every partition packs its
    own rows, a bounded number at a time.  An example above a limit gets a sequence of its
    own.  Repeated rows are packed as often as they occur, null counts are 0, and an empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            demands = np.stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns[1:4]], axis=1)
            places = np.zeros((2, len(demands)), np.int64)
            for chosen in pack_examples(demands, limits):
                places[0, chosen] = sequence
                places[1, chosen] = np.cumsum(demands[chosen, 0]) - demands[chosen, 0]
                sequence += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places)], names=[*batch.schema.names, "sequence_id", "offset"])

    counts = [F.col(name).cast("long").alias(name) for name in ("tokens", "segments", "loss_tokens")]
    wanted = examples.select(F.col(f"`{key}`").alias(key), *counts)
    kind = wanted.schema[key].dataType.simpleString()
    return wanted.mapInArrow(pack, f"`{key}` {kind}, {EXAMPLES}, sequence_id LONG, offset LONG")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
