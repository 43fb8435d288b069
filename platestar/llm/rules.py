"""Quality rules that vote instead of each having a veto.

Hard limits reject texts with too few words or mostly repeated passages.  All
other rules vote good, bad or abstain, and the model in ``votes`` weighs them by
how far they agree: a text goes when the posterior probability that it is good
falls below one half, not when one rule of many dislikes it.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platestar.llm import votes, words
from platestar.llm.columns import others, unused
from platestar.session import stage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_letters", "n_digits", "n_exclaims",
    "n_unspaced",
)
COUNTS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


_SYMBOL, _EXCLAIM, _DIGIT = _bytes(SYMBOLS), _bytes("!"), _bytes("0123456789")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")
# The second and later bytes of one character.
_REST = np.zeros(256, bool)
_REST[0x80:0xC0] = True
_WHITE = _bytes(" \t\n\x0b\x0c\r")

# Scripts written without spaces between words: Thai and Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x20000, 0x323AF),
)
# Characters that make about one word in them.
UNSPACED_WORD = 3


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point, as bits: 1 a letter, 2 in upper case, 4 of a script without spaces."""
    kinds = np.zeros(0x323B1, np.uint8)
    for code in range(128, len(kinds)):
        category = unicodedata.category(chr(code))
        kinds[code] = (category[0] == "L") + 2 * (category == "Lu")
    for first, last in UNSPACED:
        kinds[first : last + 1] |= 4
    return kinds


def _beyond_ascii(data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
    """Letters, upper-case letters and characters of scripts without spaces in each text, ASCII left out."""
    lead = np.flatnonzero(data >= 0xC0)
    b = [np.take(data, lead + i, mode="clip").astype(np.int32) for i in range(4)]
    two = (b[0] & 0x1F) << 6 | b[1] & 0x3F
    three = (b[0] & 0x0F) << 12 | (b[1] & 0x3F) << 6 | b[2] & 0x3F
    four = (b[0] & 0x07) << 18 | (b[1] & 0x3F) << 12 | (b[2] & 0x3F) << 6 | b[3] & 0x3F
    code = np.where(b[0] < 0xE0, two, np.where(b[0] < 0xF0, three, four))
    kind = _kinds()[np.minimum(code, len(_kinds()) - 1)]
    return [np.diff(np.searchsorted(lead[kind & bit > 0], limits)) for bit in (1, 2, 4)]


def repeated_words(found: words.Words, n_texts: int, width: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in a run of ``width`` words found there twice or more."""
    hashes, first = words.windows(found, width)
    if not len(hashes):
        return np.zeros(n_texts, np.int64)
    keys = words.mix(hashes + found.text[first].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    cover = np.zeros(len(found.hash) + 1, np.int64)
    cover[first[twice]] += 1
    cover[first[twice] + width] -= 1
    return np.bincount(found.text[np.cumsum(cover[:-1]) > 0], minlength=n_texts)


def _duplicate_lines(text: str | None) -> tuple[int, int]:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def measure(array: pa.Array) -> pa.Array:
    """The counts named in ``COUNTS`` for each text; all 0 for a null or empty one."""
    parts = [np.zeros((0, len(COUNTS)), np.int64)]
    for at, upto in words.chunks(array):
        part = array.slice(at, upto - at)
        texts = words.texts_of(part)
        data, limits = texts
        found = words.split(texts)
        n = upto - at
        lines = np.array([_duplicate_lines(t) for t in part.to_pylist()], np.int64).reshape(n, 2)
        distinct = np.unique(words.mix(found.hash + found.text.astype(np.uint64)), return_index=True)[1]
        chars = partial(words.count_between, limits=limits)
        letters, upper, unspaced = _beyond_ascii(data, limits) if len(data) else [0, 0, np.zeros(n, np.int64)]
        parts.append(
            np.stack(
                [
                    np.bincount(found.text, minlength=n),
                    chars(~(_WHITE | _REST)[data]),
                    chars(_SYMBOL[data]),
                    lines[:, 1],
                    repeated_words(found, n),
                    lines[:, 0],
                    np.bincount(found.text[distinct], minlength=n),
                    chars(_UPPER[data]) + upper,
                    chars(_LETTER[data]) + letters,
                    chars(_DIGIT[data]),
                    chars(_EXCLAIM[data]),
                    unspaced,
                ],
                axis=1,
            )
        )
    table = np.concatenate(parts)
    return pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(table.T)], names=list(COUNTS))


count_texts = F.arrow_udf(measure, COUNTS_TYPE)


def rule_votes(counts: str = "") -> dict[str, Column]:
    """Each rule's vote from the counts of a text: 1 good, -1 bad, 0 abstains.

    Most rules only complain.  Shares are compared by multiplying out, so that a
    text without words or letters needs no division; every rule abstains on it.
    ``counts`` names the column of ``count_texts``, if it isn't taken apart.
    Scripts without spaces have no word lengths to judge, and signs are compared with
    the words that their characters would make.
    """
    c = {name: F.col(counts + name) for name in COUNTS}
    n = c["n_words"]
    some = n >= MIN_WORDS
    size = n + F.floor(c["n_unspaced"] / UNSPACED_WORD)
    spaced = 2 * c["n_unspaced"] <= c["n_letters"]
    bad = {
        "vote_word_length": some & spaced & ~c["word_chars"].between(2 * n, 15 * n),
        "vote_symbols": 10 * c["n_symbols"] > size,
        "vote_exclaims": 10 * c["n_exclaims"] > size,
        "vote_capitals": 5 * c["n_upper"] > 2 * c["n_letters"],
        "vote_digits": 4 * c["n_digits"] > c["word_chars"],
        "vote_repeats": 4 * c["n_repeat_words"] > n,
        "vote_lines": (c["n_lines"] >= 4) & (5 * c["n_dup_lines"] > 2 * c["n_lines"]),
    }
    plain = some & (5 * c["n_upper"] < c["n_letters"]) & (50 * (c["n_symbols"] + c["n_exclaims"]) < size)
    varied = (10 * c["n_repeat_words"] < n) & (3 * c["n_distinct_words"] > n)
    good = {
        "vote_prose": plain & varied & (~spaced | c["word_chars"].between(3 * n, 10 * n)),
        "vote_layout": plain & varied & (c["n_lines"] >= 2) & (c["n_dup_lines"] == 0),
    }
    return {name: F.when(when, -1).otherwise(0) for name, when in bad.items()} | {
        name: F.when(when, 1).otherwise(0) for name, when in good.items()
    }


def _verdict(model: votes.VoteModel, counts: str = "") -> tuple[Column, Column, Column]:
    """Whether a hard limit fails, the posterior probability, and whether the text is kept."""
    n = F.col(f"{counts}n_words")
    failed = (n < MIN_WORDS) | (100 * F.col(f"{counts}n_repeat_words") > MAX_REPEATED_PERCENT * n)
    quality = votes.probability(model, list(rule_votes(counts).values()))
    return failed, quality, ~failed & (quality >= 0.5)


def score_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts of each text and the verdict.

    Adds the columns of ``COUNTS``, ``base_failed`` (too few words, or more than
    30% of them in repeated passages), ``quality`` (posterior probability) and
    ``kept``.  Existing columns of these names are replaced.  A null text counts
    as an empty one and fails; repeated rows are judged alike; an empty table
    gives an empty result.  The counts are staged, as the votes of all rows are
    needed before the first verdict.
    """
    rest = [F.col(f"`{name}`") for name in others(docs, (*COUNTS, "base_failed", "quality", "kept", text))]
    own = unused(docs, "_counts")
    counted = docs.select(*rest, count_texts(F.col(text)).alias(own))
    counted = stage(counted.select(*rest, f"{own}.*"), "quality-rules")
    failed, quality, kept = _verdict(votes.fit_votes(counted, rule_votes()))
    return counted.withColumns({"base_failed": failed, "quality": quality, "kept": kept})


def drop_rejected(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with unchanged columns.

    The votes of all texts are counted first; each text is then judged as it is read
    again, so that no text is shuffled or staged.
    """
    own = unused(docs, "_counts")
    counts = count_texts(F.col(text)).alias(own)
    model = votes.fit_votes(docs.select(counts), rule_votes(f"{own}."))
    return docs.select("*", counts).where(_verdict(model, f"{own}.")[2]).drop(own)
