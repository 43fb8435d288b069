"""Group spelling variants: words that are one inserted, deleted or replaced letter apart.

1. The words of all texts are counted, A to Z in lower case.
2. Two words one edit apart agree on their first half or on their last half, whichever
   the edit left alone.  So words meet in blocks of equal length and equal half; words
   of the next length join in, for inserted letters.
3. A block is a sorted list.  A word is compared with the whole list by the rows of one
   banded edit matrix: neighbours in the list share a prefix, so the rows of that prefix
   stay, and only the rest is computed.  Once a row exceeds one edit, all words with the
   same prefix are skipped.  In the blocks of equal last halves words are read backwards.
   All words of several blocks advance at once, each at its own place of the list.
4. A word's form is its most frequent neighbour, if that one is clearly more frequent.
   Following forms leads to the root of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platestar.llm import words
from platestar.session import stage

LEAST_LETTERS = 5
LEAST_COUNT = 3
# How many times as frequent as a word its form must be.
RATIO = 2
# Letters of the words that are held as one part of a block; larger blocks meet part by part.
PART_LETTERS = 1 << 20
# Letters of the words whose blocks are worked on together.
TOGETHER = 1 << 19

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_BEYOND = 0xC3  # first of the two bytes of U+00C0 to U+00FF


def letter_runs(texts: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of every run of the letters A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTER[texts.data]
    lead = texts.data == _BEYOND
    inside |= lead
    inside[1:] |= lead[:-1]
    return words.runs(inside, texts.limits)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words with enough letters and occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in words.chunks(batch.column(0)):
                texts = words.lowered(words.texts_of(batch.column(0).slice(at, upto - at)))
                _, start, end = letter_runs(texts)
                beyond = np.concatenate([np.zeros(1, np.int32), np.cumsum(texts.data == _BEYOND, dtype=np.int32)])
                long = end - start - (beyond[end] - beyond[start]) >= least_letters
                start, end = start[long], end[long]
                # The words side by side, as the buffer of one string column.
                steps = np.zeros(len(texts.data) + 1, np.int8)
                steps[start] += 1
                steps[end] -= 1
                data = texts.data[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)]
                limits = np.concatenate([[0], np.cumsum(end - start)])
                found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(limits), pa.py_buffer(data)).value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _blocks(vocabulary: DataFrame) -> DataFrame:
    """The words of every block with at least two, each as often as it meets a part of the block.

    Words of ``length`` letters, or one more, share the half ``shared``.  ``spelled`` is the
    word read from that half on.  A row ``asks`` for its neighbours, is ``listed`` as one, or both.
    """
    size = F.length("word")
    keyed = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    keyed = keyed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"), F.expr("left(word, length div 2)").alias("_head"))
    half = F.when(F.col("backward"), F.expr("right(word, length - length div 2)")).otherwise(F.col("_head"))
    keyed = keyed.select("word", "n", "length", "backward", "_head", F.xxhash64("length", "backward", half).alias("block"), F.length(half).alias("shared"))
    sized = keyed.groupBy("block").agg(F.count("*").alias("_n"), F.sum("length").alias("_letters")).where("_n > 1")
    sized = sized.select("block", F.ceil((F.col("_letters") + 1) / PART_LETTERS).cast("int").alias("_parts"))
    keyed = keyed.join(sized, "block").withColumn("_own", F.pmod(F.xxhash64("word"), F.col("_parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("_parts") - 1)
    asking = F.transform(others, lambda part: F.struct(F.col("_own").alias("a"), part.alias("b")))
    listed = F.transform(others, lambda part: F.struct(part.alias("a"), F.col("_own").alias("b")))
    return keyed.select("*", F.explode(F.array_distinct(F.concat(asking, listed))).alias("_at")).select(
        F.xxhash64("block", "_at.a", "_at.b").alias("block"),
        "length",
        "shared",
        "backward",
        F.xxhash64("_head").alias("head"),
        F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"),
        "n",
        (F.col("_own") == F.col("_at.a")).alias("asks"),
        (F.col("_own") == F.col("_at.b")).alias("listed"),
    )


def letter_rows(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of letters per word, padded with zeros, and the number of letters of each."""
    size = np.array(pc.utf8_length(array), np.int64)
    flat = np.frombuffer("".join(array.to_pylist()).encode("latin-1"), np.uint8)
    out = np.zeros((len(size), int(size.max(initial=0)) + 2), np.uint8)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(flat)) - (np.cumsum(size) - size)[row]] = flat
    return out, size


def neighbours(letters: np.ndarray, size: np.ndarray, block: np.ndarray, shared: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, listed word) of the same block that are exactly one edit apart.

    Words stand in order of block and letters; the words of a block have their first
    ``shared`` letters in common.
    """
    n, width = letters.shape
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Letters in common with the word before; none with that of another block.
    differ = letters[1:] != letters[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), size[1:])
    common = np.concatenate([[-1], np.where(block[1:] == block[:-1], common, -1), [-1]])
    # For each word and number of letters, the next word that does not share as many.
    base = int(shared.min())
    depths = np.arange(base, width + 1)
    ahead = np.where(common[1:, None] < depths, np.arange(1, n + 1)[:, None], n)
    ahead = np.minimum.accumulate(ahead[::-1], axis=0)[::-1]

    first = np.flatnonzero(common[:-1] == -1)
    ask = np.flatnonzero(asks)
    word = first[np.searchsorted(first, ask, "right") - 1]
    depth = shared[ask]
    # Rows of the edit matrix per asking word and depth: one column before the diagonal, the diagonal, one after.
    rows = np.zeros((len(ask), width + 1 - base, 3), np.uint8)
    lane = np.arange(len(ask))
    rows[lane, depth - base] = 1, 0, 1
    padded = np.concatenate([np.zeros((n, 1), np.uint8), letters, np.zeros((n, 1), np.uint8)], axis=1)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(lane):
        # Words that end here: compare lengths, go on to the next one.
        ended = depth == size[word]
        if ended.any():
            at = np.flatnonzero(ended)
            own, other = ask[lane[at]], word[at]
            column = size[own] - size[other] + 1
            near = (column >= 0) & (column <= 2)
            near[near] = rows[lane[at[near]], depth[at[near]] - base, column[near]] == 1
            left.append(own[near])
            right.append(other[near])
            word[at] += 1
            depth[at] = common[word[at]]
        going = depth >= 0
        if not going.all():
            lane, word, depth = lane[going], word[going], depth[going]
        step = np.flatnonzero(depth < size[word])
        if not len(step):
            continue
        who, where, deep = lane[step], word[step], depth[step]
        before = rows[who, deep - base]
        letter = letters[where, deep]
        own = ask[who]
        one = np.minimum(before[:, 1] + 1, before[:, 0] + (padded[own, deep] != letter))
        two = np.minimum(np.minimum(before[:, 1] + (padded[own, deep + 1] != letter), before[:, 2] + 1), one + 1)
        three = np.minimum(before[:, 2] + (padded[own, deep + 2] != letter), two + 1)
        rows[who, deep + 1 - base] = np.minimum(np.stack([one, two, three], axis=1), 2)
        dead = np.minimum(np.minimum(one, two), three) > 1
        depth[step] += 1
        skip = step[dead]
        word[skip] = ahead[word[skip], depth[skip] - base]
        depth[skip] = common[word[skip]]
        going = depth >= 0
        if not going.all():
            lane, word, depth = lane[going], word[going], depth[going]
    return np.concatenate(left), np.concatenate(right)


def _nearest(rows: pa.Table) -> pa.RecordBatch:
    """For each word that asks: how many words of its block are near it, and the most frequent of them."""
    letters, size = letter_rows(rows["spelled"].combine_chunks())
    block, n, head, length = (rows[name].to_numpy() for name in ("block", "n", "head", "length"))
    backward, listed, asks = (rows[name].to_numpy() for name in ("backward", "listed", "asks"))
    one, two = neighbours(letters, size, block, rows["shared"].to_numpy(), asks)
    # Pairs of the longer words belong to another block, and pairs that agree on both halves to that of the first.
    own = listed[two] & (np.minimum(size[one], size[two]) == length[one]) & ~(backward[one] & (head[one] == head[two]))
    one, two = one[own], two[own]
    spelled = rows["spelled"].combine_chunks()
    word = pc.if_else(rows["backward"].combine_chunks(), pc.utf8_reverse(spelled), spelled)
    rank = np.array(pc.rank(word, tiebreaker="dense"), np.int64)
    order = np.lexsort((rank[two], -n[two], one))
    one, first, count = np.unique(one[order], return_index=True, return_counts=True)
    best = two[order][first]
    columns = [word.take(pa.array(one)), pa.array(count), word.take(pa.array(best)), pa.array(n[best])]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form", "form_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Works through sorted blocks, several whole ones at a time."""
    held: list[pa.RecordBatch] = []
    letters = 0
    for batch in batches:
        held.append(batch)
        letters += pc.sum(pc.utf8_length(batch.column("spelled"))).as_py() or 0
        if letters >= TOGETHER:
            rows = pa.Table.from_batches(held)
            block = rows["block"].to_numpy()
            cut = int(np.flatnonzero(block != block[-1]).max(initial=-1)) + 1
            if cut:
                yield _nearest(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
            letters = pc.sum(pc.utf8_length(rows["spelled"].slice(cut))).as_py()
    if held:
        yield _nearest(pa.Table.from_batches(held))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of each word (``word``, ``form``) lead in the end.

    Every round doubles the steps taken, so it takes few rounds.
    """
    links = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stage(links.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return links


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: float = RATIO) -> DataFrame:
    """One row per word of all texts that has enough letters and occurrences.

    ``word``; ``n``, its occurrences; ``n_near``, how many other such words are one inserted,
    deleted or replaced letter away; ``form``, the most frequent of these (of several the
    first in code-point order) if it occurs at least ``ratio`` times as often, else null;
    ``form_n``, its occurrences; ``root``, where following forms ends, the word itself
    without a form.  Null and empty texts have no words, repeated rows count each time,
    other columns are ignored, and texts without such words give no rows.
    """
    spark = docs.sparkSession
    vocabulary = stage(count_words(docs, least_letters, least_count), "vocabulary")
    blocks = _blocks(vocabulary).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
    found = blocks.sortWithinPartitions("length", "block", "spelled").mapInArrow(_scan, "word string, n_near long, form string, form_n long")
    alone = vocabulary.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).alias("_best"))
    best = F.struct((-F.col("form_n")).alias("less"), "form")
    near = found.select("word", F.lit(None).alias("n"), "n_near", best.alias("_best"))
    words_ = near.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("_best").alias("_best"))
    chosen = F.when(-F.col("_best.less") >= ratio * F.col("n"), F.col("_best"))
    words_ = stage(words_.withColumn("_best", chosen).select("word", "n", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.less")).alias("form_n")), "words")
    roots = follow(words_.where("form IS NOT NULL"))
    return words_.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
