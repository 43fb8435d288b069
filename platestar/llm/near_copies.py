"""Groups of near copies: ProbMinHash sketches, banding and exact verification.

Two texts are near copies when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; groups are the connected components of that relation.  With
``repeats`` on, a shingle weighs as much as it occurs, and the similarity is the sum of the
smaller counts over the sum of the larger ones.

1. Texts are named by a 64-bit hash, so exact copies share a name and count once.
2. ProbMinHash sketches every text.  A shingle sends arrivals of a Poisson process
   to random registers, at a rate equal to its weight; each register keeps its first.
   Two registers agree with a chance equal to the texts' probability Jaccard similarity,
   which is never below the similarity that pairs are verified on.  A shingle stops once
   its next arrival is later than every register's first.
3. Texts that agree on all registers of a band meet in a bucket.  In a small bucket
   all pairs are compared.  In a large one, members are compared with a few leaders;
   members already in one group need no comparison with each other, so a bucket full
   of near copies is settled after a round or two.  The others get more leaders each
   round until every pair has been decided.  Pairs whose lengths, registers or
   shingle parities rule out the wanted similarity are passed over at once.
4. Pairs are verified on all their shingles before they count as links.  Each occurrence of
   a repeated shingle is an element of its own, so plain sets carry the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platestar.llm import words
from platestar.session import stage

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 160
# Registers in a band at most; fewer if a pair at the wanted similarity would otherwise
# meet in no band more often than this.
ROWS = 5
MISSED = 4e-6
# Largest bucket whose pairs are all compared; at most half as many pairs as that per member.
SMALL_BUCKET = 12
LEADERS = 4
# Two bits of each register are kept for a first look at a pair.
CODE_WORDS = 2 * REGISTERS // 64
# Shingles are dealt over so many cells, and each cell keeps whether their number is odd.
# Two texts differ in at most as many cells as there are shingles in only one of them.
CELL_WORDS = 8
FACTS = ["size", *[f"code{i}" for i in range(CODE_WORDS)], *[f"cell{i}" for i in range(CELL_WORDS)]]

_TEXT_SHIFT, _HASH_SHIFT = np.uint64(44), np.uint64(20)


def band_rows(similarity: float) -> int:
    """Registers in each band, so that pairs of this similarity meet in all but ``MISSED`` of the cases."""
    for rows in range(ROWS, 0, -1):
        if (1 - similarity**rows) ** (REGISTERS // rows) <= MISSED:
            return rows
    raise ValueError(f"similarity {similarity} is too low to be found by {REGISTERS} registers")


def most_different(similarity: float) -> int:
    """Registers that differ between two texts of this similarity, but for one pair in a million at most."""
    chance, most = min(similarity, 1.0) ** REGISTERS, 0
    total = chance
    while total < 1 - 1e-6:
        most += 1
        chance = math.comb(REGISTERS, most) * (1 - similarity) ** most * similarity ** (REGISTERS - most)
        total += chance
    return most


def shingles(texts: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, 44-bit hash and count of each distinct shingle, in order of text and hash.

    A text of one to four words has all of them as its only shingle.
    """
    found = words.split(texts)
    size = np.bincount(found.text, minlength=len(texts.limits) - 1)
    hashes, first = words.windows(found, SHINGLE)
    parts, owners = [hashes], [found.text[first]]
    for width in range(1, SHINGLE):
        if (size == width).any():
            hashes, first = words.windows(found, width)
            owner = found.text[first]
            whole = size[owner] == width
            parts.append(hashes[whole])
            owners.append(owner[whole])
    keys = np.concatenate(owners).astype(np.uint64) << _TEXT_SHIFT | np.concatenate(parts) >> _HASH_SHIFT
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _TEXT_SHIFT).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def occurrences(text: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every occurrence of each shingle; the first keeps the shingle's hash."""
    if not len(count) or count.max() == 1:
        return text, shingle
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    every = np.repeat(shingle, count)
    later = number > 0
    every[later] = words.mix(every[later] + (number[later].astype(np.uint64) << _TEXT_SHIFT)) >> _HASH_SHIFT
    return np.repeat(text, count), every


def sketch(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """ProbMinHash registers of each text, from its weighted shingles."""
    registers = np.full((n_texts, REGISTERS), np.iinfo(np.uint64).max)
    flat = registers.reshape(-1)
    rate = weight.astype(np.float32)
    time = np.zeros(len(text), np.float32)
    low = shingle & np.uint64(0xFFFFFFFF)
    seed = words.mix(shingle)
    step = 0
    while len(text):
        # Few shingles left: several arrivals of each at once.
        width = int(np.clip(20_000 // len(text), 1, 64))
        steps = np.arange(step + 1, step + width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        step += width
        random = words.mix(seed[:, None] + steps)
        wait = -np.log(((random & np.uint64(0xFFFFFF)).astype(np.float32) + 0.5) / np.float32(1 << 24))
        times = time[:, None] + np.cumsum(wait / rate[:, None], axis=1, dtype=np.float32)
        place = ((random >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
        place += text[:, None] * REGISTERS
        # Bits of positive floats sort like the numbers, so one minimum keeps time and shingle.
        arrival = times.view(np.uint32).astype(np.uint64) << np.uint64(32) | low[:, None]
        np.minimum.at(flat, place.reshape(-1), arrival.reshape(-1))
        latest = registers.max(axis=1) >> np.uint64(32)
        time = times[:, -1]
        going = time.view(np.uint32) <= latest[text]
        text, time, rate, low, seed = text[going], time[going], rate[going], low[going], seed[going]
    return registers & np.uint64(0xFFFFFFFF)


SKETCH_TYPE = "bands array<bigint>, size int, " + ", ".join(f"{name} bigint" for name in FACTS[1:])


def odd_cells(text: np.ndarray, shingle: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text one bit per cell: whether an odd number of its shingles falls there."""
    cells = np.zeros((n_texts, CELL_WORDS), np.uint64)
    cell = (shingle >> np.uint64(20)) % np.uint64(64 * CELL_WORDS)
    word = text * CELL_WORDS + (cell >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(cells.reshape(-1), word, np.uint64(1) << (cell & np.uint64(63)))
    return cells.view(np.int64)


def sketch_texts(array: pa.Array, rows: int = ROWS, repeats: bool = False) -> pa.Array:
    """For each text a bucket name per band of ``rows`` registers, its number of shingles, two bits of each register and its odd cells.

    A text without words has no buckets.
    """
    out: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    lengths, codes = [np.zeros(0, np.int64)], [np.zeros((0, CODE_WORDS + CELL_WORDS), np.int64)]
    n_bands = REGISTERS // rows
    for at, upto in words.chunks(array):
        text, shingle, count = shingles(words.texts_of(array.slice(at, upto - at)))
        low = sketch(text, shingle, count if repeats else np.ones(len(text)), upto - at)
        if repeats:
            text, shingle = occurrences(text, shingle, count)
        bands = low[:, : n_bands * rows].reshape(upto - at, n_bands, rows)
        keys = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), bands.shape[:2]).copy()
        for row in range(rows):
            keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
        lengths.append(np.bincount(text, minlength=upto - at))
        some = lengths[-1] > 0
        bits = np.stack([low & np.uint64(1), low >> np.uint64(1) & np.uint64(1)], axis=2).astype(np.uint8)
        packed = np.packbits(bits.reshape(upto - at, -1), axis=1).view("<i8")
        codes.append(np.hstack([packed, odd_cells(text, shingle, upto - at)]))
        out.append(keys[some].reshape(-1))
        sizes.append(some * n_bands)
    values = np.concatenate(out) if out else np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
    bands = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
    columns = [pa.array(np.concatenate(lengths).astype(np.int32)), *map(pa.array, np.ascontiguousarray(np.concatenate(codes).T))]
    return pa.StructArray.from_arrays([bands, *columns], names=["bands", *FACTS])


def shingle_sets(array: pa.Array, repeats: bool = False) -> pa.Array:
    """The shingles of each text as 32-bit hashes, every occurrence with its own if ``repeats`` count."""
    values, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at, upto in words.chunks(array):
        text, shingle, count = shingles(words.texts_of(array.slice(at, upto - at)))
        if repeats:
            text, shingle = occurrences(text, shingle, count)
        values.append((shingle & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(text, minlength=upto - at))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``): each node with the smallest of its component.

    Alternates two star contractions.  No step gathers a component: a node sees only
    the smallest of its neighbours.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.union(low).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    one = sets.select(F.col("node").alias("a"), F.col("set").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("set").alias("y"))
    both = pairs.join(one, "a").join(two, "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def _plausible(similarity: float) -> Column:
    """Whether sizes, registers and cells leave room for the wanted similarity between ``one`` and ``two``."""
    differ = F.lit(0)
    for i in range(CODE_WORDS):
        bits = F.col(f"one.code{i}").bitwiseXOR(F.col(f"two.code{i}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ += F.bit_count(either)
    sizes = (F.col("one.size") >= similarity * F.col("two.size")) & (F.col("two.size") >= similarity * F.col("one.size"))
    apart = F.lit(0)
    for i in range(CELL_WORDS):
        apart += F.bit_count(F.col(f"one.cell{i}").bitwiseXOR(F.col(f"two.cell{i}")))
    # At similarity s, (1 - s) / (1 + s) of all shingles of the pair are in only one text.
    room = apart * (1 + similarity) <= (1 - similarity) * F.expr("one.size + two.size") + 1e-6
    return sizes & (differ <= most_different(similarity)) & room


def _rounds(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """Components among the members (``bucket``, ``one``) of shared buckets; None without links.

    ``one`` holds a text's name (``node``), its number of shingles, register bits and odd cells.
    """
    ordered = [F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")]
    sized = members.groupBy("bucket").agg(F.count("*").alias("n"))
    small = members.join(sized.where(F.col("n") <= SMALL_BUCKET), "bucket").drop("n")
    pairs = small.join(small.withColumnRenamed("one", "two"), "bucket").where(F.expr("one.node < two.node") & _plausible(similarity))
    pairs = pairs.select(*ordered)
    large = members.join(sized.where(F.col("n") > SMALL_BUCKET), "bucket")
    open_ = stage(large.withColumn("group", F.col("one.node")).withColumn("led", F.lit(False)), "buckets")
    leaders, links, groups = LEADERS, None, None
    while True:
        # About so many members of each bucket lead.  A text leads in all buckets of one size
        # at once, and one that has led before has met everybody, so pairs hardly repeat.
        draw = F.pmod(F.xxhash64("one.node"), F.lit(1 << 30)) / (1 << 30)
        open_ = open_.withColumn("leads", ~F.col("led") & (draw * F.col("n") < leaders))
        leading = open_.where("leads").select("bucket", F.col("one").alias("two"), F.col("group").alias("_group"))
        met = open_.where("NOT led").join(leading, "bucket")
        led = met.where((F.col("group") != F.col("_group")) & _plausible(similarity))
        found = stage(_verified(pairs.union(led.select(*ordered)).distinct(), sets, similarity), "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
        open_ = open_.withColumn("led", F.col("led") | F.col("leads"))
        if groups is not None:
            open_ = open_.drop("group").join(groups, F.col("one.node") == F.col("node"), "left")
            open_ = open_.withColumn("group", F.coalesce("component", "one.node"))
        open_ = stage(open_.select("bucket", "n", "one", "group", "led"), "buckets")
        # A bucket is settled when its members form one group or have all been leaders.
        mixed = open_.groupBy("bucket").agg(F.min("group").alias("_low"), F.max("group").alias("_high"), F.min("led").alias("_all"))
        open_ = stage(open_.join(mixed.where("_low != _high AND NOT _all").select("bucket"), "bucket", "left_semi"), "buckets")
        if open_.isEmpty():
            return groups
        pairs, leaders = pairs.limit(0), leaders * 8


def group_copies(docs: DataFrame, key: str = "doc_id", similarity: float = SIMILARITY, repeats: bool = False) -> DataFrame:
    """One row per document: its key, ``group_id``, ``text_id`` and ``component``.

    ``group_id`` is the smallest key in the document's group, its own if it has no
    copy.  ``text_id`` is equal for equal texts, ``component`` for all texts of a group,
    also where keys repeat.  A null text counts as an empty
    one; texts without words are copies only if they are equal.  Repeated rows stay
    repeated and share a group.  Null keys are allowed; a group has a null
    ``group_id`` only if all its keys are null.  An empty table gives an empty result.
    """
    rows = band_rows(similarity)

    def sketched(array: pa.Array) -> pa.Array:
        return sketch_texts(array, rows, repeats)

    def elements(array: pa.Array) -> pa.Array:
        return shingle_sets(array, repeats)

    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_id"), text.alias("_text"))
    slim = stage(named.select("_key", "text_id", F.arrow_udf(sketched, SKETCH_TYPE)("_text").alias("_sketch")), "sketches")
    banded = slim.select(F.col("text_id").alias("node"), F.explode("_sketch.bands").alias("bucket"))
    # Copies of one text fall together before the shuffle; buckets of a single text go.
    shared = banded.groupBy("bucket").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low != _high")
    members = stage(banded.join(shared.select("bucket"), "bucket", "left_semi").distinct(), "members")
    texts = slim.groupBy("text_id").agg(F.min("_key").alias("_first"))
    wanted = texts.join(members.select(F.col("node").alias("text_id")).distinct(), "text_id", "left_semi")
    # Joined on the key as well, so that the copies of one text don't meet in one task.
    chosen = named.join(wanted.withColumnRenamed("text_id", "_id"), F.col("text_id").eqNullSafe(F.col("_id")) & F.col("_key").eqNullSafe(F.col("_first")))
    sets = chosen.select(F.col("text_id").alias("node"), F.arrow_udf(elements, "array<int>")("_text").alias("set"))
    sets = stage(sets.dropDuplicates(["node"]), "shingles")
    facts = slim.select(F.col("text_id").alias("node"), *[F.col(f"_sketch.{name}").alias(name) for name in FACTS]).distinct()
    members = members.join(facts, "node").select("bucket", F.struct(*facts.columns).alias("one"))
    groups = _rounds(stage(members, "members"), sets, similarity)
    if groups is None:
        texts = texts.withColumn("component", F.col("text_id"))
    else:
        texts = texts.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        texts = texts.withColumn("component", F.coalesce("component", "text_id"))
    first = texts.groupBy("component").agg(F.min("_first").alias("group_id"))
    texts = texts.join(first, "component").select("text_id", "group_id", "component")
    return slim.join(texts, "text_id").select(F.col("_key").alias(key), "group_id", "text_id", "component")


def drop_copies(docs: DataFrame, key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest key.

    Of rows that repeat both key and text one stays.  Columns are unchanged.
    """
    groups = group_copies(docs, key, similarity).where(F.col(key).eqNullSafe(F.col("group_id")))
    kept = groups.groupBy("component").agg(F.min(F.struct("text_id", "group_id")).alias("_kept"))
    kept = kept.select(F.col("_kept.text_id").alias("_id"), F.col("_kept.group_id").alias("_group"))
    named = docs.select(F.struct("*").alias("_row"), F.col(f"`{key}`").alias("_key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_name"))
    joined = named.join(kept, F.col("_key").eqNullSafe(F.col("_group")) & (F.col("_name") == F.col("_id")), "left_semi")
    return joined.dropDuplicates(["_key", "_name"]).select("_row.*")


def similar_pairs(texts: list[str], similarity: float = SIMILARITY, repeats: bool = False) -> Iterator[tuple[int, int]]:
    """All near copies among a few texts, by comparing every pair; for checks of small samples."""
    sets = [set(s) for s in shingle_sets(pa.array(texts, pa.string()), repeats).to_pylist()]
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if (x or y) and len(x & y) >= similarity * len(x | y) or texts[i] == texts[j]:
                yield j, i
