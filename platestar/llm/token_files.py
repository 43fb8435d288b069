"""Token files: the ids of a corpus in key order, entropy-coded and seekable.

A file set is a Parquet folder with one row per segment.  A segment holds whole
documents in key order: their keys and lengths, a frequency table, the coded
blocks and a checkpoint for each block.  Segments can be decoded in parallel, and
a reader can start at any block.  Spark's commit protocol writes the folder, so a
lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platestar.llm import rans, tokens

END_ID = 2
# Ids after which a segment is closed; a longer document has a segment of its own.
SEGMENT = 1 << 21
# Bytes for remembered words; writing token files needs little other memory.
REMEMBERED = 144 << 20


def _schema(key: T.DataType) -> T.StructType:
    mark = T.StructType([T.StructField(n, T.LongType()) for n in rans.Checkpoint._fields])
    return T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("tokens_before", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("keys", T.ArrayType(key)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("symbols", T.BinaryType()),
            T.StructField("frequencies", T.BinaryType()),
            T.StructField("bits", T.IntegerType()),
            T.StructField("checkpoints", T.ArrayType(mark)),
            T.StructField("payload", T.BinaryType()),
        ]
    )


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID, key: str = "doc_id", segment: int = SEGMENT
) -> None:
    """Tokenise all documents and write their ids to ``path`` in ascending key order.

    Each document ends with ``end_id``; a null or empty text is that id alone.  Null
    keys come first, rows with equal keys stand side by side, each with its own text.
    Other columns are ignored.  An empty table gives an empty file set.
    """
    known = tokens.vocabulary_path(vocabulary)
    wanted = docs.select(F.col(key).alias("key"), "text")
    schema = _schema(wanted.schema["key"].dataType)
    from pyspark.sql.pandas.types import to_arrow_schema

    layout = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = tokens.encoder(known, REMEMBERED)
        end = np.array([end_id], encoder.dtype)
        part, before = TaskContext.get().partitionId(), 0
        keys: list = []
        texts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            table = rans.make_table(ids)
            payload, marks = rans.encode(ids, table)
            row = {
                "part": part, "tokens_before": before, "n_tokens": len(ids), "keys": keys,
                "lengths": [len(t) for t in texts], "symbols": table.symbols.tobytes(),
                "frequencies": table.frequencies.tobytes(), "bits": table.bits,
                "checkpoints": [m._asdict() for m in marks], "payload": payload,
            }
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(name)
                texts.append(np.concatenate([encoder.ids(text.as_py()), end]))
                held += len(texts[-1])
                if held >= segment:
                    yield close()
                    before, held, keys, texts = before + held, 0, [], []
        if keys:
            yield close()

    # The second column spreads rows that repeat one key.
    ordered = wanted.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key")
    ordered.mapInArrow(write, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a file set, from its decoded ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with
    the end id, ``ids_crc32`` is the checksum of those as little-endian 32-bit
    integers.  ``with_ids`` adds the ids themselves in that form, as ``ids``.
    """
    files = spark.read.parquet(path)
    key = files.schema["keys"].dataType.elementType
    fields = [T.StructField("key", key), T.StructField("part", T.IntegerType())]
    fields += [T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32")]
    schema = T.StructType(fields + [T.StructField("ids", T.BinaryType())] * with_ids)
    from pyspark.sql.pandas.types import to_arrow_schema

    layout = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = batch.slice(row, 1)
                got = {n: s.column(n)[0] for n in s.schema.names}
                table = rans.Table(
                    np.frombuffer(got["symbols"].as_py(), "<u4"), np.frombuffer(got["frequencies"].as_py(), "<u4"), got["bits"].as_py()
                )
                marks = [rans.Checkpoint(**m) for m in got["checkpoints"].as_py()]
                ids = rans.decode(got["payload"].as_py(), marks, got["n_tokens"].as_py(), table)
                lengths = np.array(got["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                own = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)]
                columns = [
                    got["keys"].values, pa.array([got["part"].as_py()] * len(own), pa.int32()),
                    pa.array(ends - lengths + got["tokens_before"].as_py()), pa.array(lengths),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(own, pa.binary())] * with_ids, schema=layout)

    # One row per written partition: small, whatever the size of the corpus.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    offsets, total = [], 0
    for r in sizes:
        offsets.append((r["part"], total))
        total += r["n"]
    table = spark.createDataFrame(offsets, "part INT, _offset LONG")
    found = files.mapInArrow(read, schema).join(F.broadcast(table), "part")
    return found.select("key", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
