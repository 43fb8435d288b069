"""Label the language of each word with a linear-chain conditional random field.

A word's features are its first and last letters, its three-byte sequences and the
languages whose frequent words include it.  Learned transitions tie neighbours
together, so a short or ambiguous word follows its surroundings and a text may
switch language half way.  Forward-backward sums give each word's probabilities;
their mean over the words is the verdict on the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platestar.llm import words
from platestar.llm.columns import others, unused

UNKNOWN = "und"
# Texts per language that are gathered for training at most, drawn by hash.
TRAINING_TEXTS = 400
# Words that the chain links at a time.
CHAIN = 64
AFFIX_BITS, GRAM_BITS = 14, 14
AFFIXES = (("first", 1), ("first", 2), ("first", 3), ("last", 1), ("last", 2), ("last", 3))
# Words that make the lexicon of a language.
LEXICON = 300


class Model(NamedTuple):
    """Weights by feature and label, and between neighbouring labels."""

    labels: list[str]
    affixes: np.ndarray
    grams: np.ndarray
    lexicon: np.ndarray
    lexicon_sides: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray


class Features(NamedTuple):
    """Feature numbers of several words; ``grams`` holds those of all words in a row."""

    affixes: np.ndarray
    grams: np.ndarray
    limits: np.ndarray
    lexicon: np.ndarray


def _hashed(value: np.ndarray, bits: int) -> np.ndarray:
    return ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int32)


def _affixes(data: np.ndarray, found: words.Words) -> np.ndarray:
    """Hashed first and last one to three bytes of each word."""
    out = np.empty((len(found.start), len(AFFIXES)), np.int32)
    for column, (side, length) in enumerate(AFFIXES):
        value = np.full(len(found.start), column + 1, np.uint32)
        for i in range(length):
            at = found.start + i if side == "first" else found.end - 1 - i
            inside = (at < found.end) & (at >= found.start)
            value = value * np.uint32(257) + np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint32)
        out[:, column] = _hashed(value, AFFIX_BITS)
    return out


def _gram_of(data: np.ndarray) -> np.ndarray:
    """Hashed sequence of the byte before, at and after each place."""
    wide = np.concatenate([[np.uint8(32)], data, [np.uint8(32)]]).astype(np.uint32)
    return _hashed((wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:], GRAM_BITS)


def _in_lexicon(hashes: np.ndarray, lexicon: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which languages' lexicons hold each word, as a row of 0 and 1."""
    if not len(lexicon):
        return np.zeros((len(hashes), sides.shape[1]), np.float32)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return sides[at] * (lexicon[at] == hashes)[:, None]


def _emissions(model: Model, data: np.ndarray, found: words.Words) -> np.ndarray:
    """Score of every label for every word, from its own features."""
    score = model.affixes[_affixes(data, found)].sum(axis=1)
    score += _in_lexicon(found.hash, model.lexicon, model.lexicon_sides) @ model.lexicon_weights
    grams = _gram_of(data)
    for label in range(len(model.labels)):
        sums = np.concatenate([[0.0], np.cumsum(model.grams[:, label][grams], dtype=np.float64)])
        score[:, label] += (sums[found.end] - sums[found.start]) / (found.end - found.start)
    return score


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities and summed pair probabilities of several chains at once.

    ``emissions`` is chains x places x labels; places that aren't ``present`` stand at
    the end of a chain.
    """
    chains, places, k = emissions.shape
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    local[~present] = 1
    move = np.exp(transitions - transitions.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        ahead[:, t] = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        back = (local[:, t + 1] * behind[:, t + 1]) @ move.T
        behind[:, t] = np.where(present[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1)
    marginal = ahead * behind
    marginal /= marginal.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return marginal, (pairs * present[:, 1:, None, None]).sum(axis=(0, 1))


def _chains(text: np.ndarray, limit: int = CHAIN) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place of each word; a chain stays inside one text."""
    if not len(text):
        return text, text, 0
    new = np.concatenate([[True], text[1:] != text[:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    place = (np.arange(len(text)) - first) % limit
    chain = np.cumsum(place == 0) - 1
    return chain, place, int(chain[-1]) + 1


def label_words(model: Model, array: pa.Array) -> tuple[words.Words, np.ndarray]:
    """The words of lower-case texts and the probability of each label for each word."""
    texts = words.texts_of(array)
    found = words.split(texts)
    chain, place, n = _chains(found.text)
    out = np.zeros((len(found.text), len(model.labels)))
    if n and model.labels:
        scores = _emissions(model, texts.data, found)
        grid = np.zeros((n, int(place.max()) + 1, len(model.labels)))
        present = np.zeros(grid.shape[:2], bool)
        grid[chain, place], present[chain, place] = scores, True
        out = forward_backward(grid, model.transitions, present)[0][chain, place]
    return found, out


def predict(model: Model, array: pa.Array) -> pa.Array:
    """Language and score of each text; ``und`` with score 0 without words or labels."""
    names, scores = [], []
    for at, upto in words.chunks(array):
        found, likely = label_words(model, pc.utf8_lower(array.slice(at, upto - at)))
        n = upto - at
        size = np.bincount(found.text, minlength=n)
        mean = np.stack([np.bincount(found.text, likely[:, i], n) for i in range(len(model.labels))] or [np.zeros(n)], axis=1)
        mean = mean / np.maximum(size, 1)[:, None]
        best = mean.argmax(axis=1)
        for i in range(n):
            known = size[i] > 0 and len(model.labels) > 0
            names.append(model.labels[best[i]] if known else UNKNOWN)
            scores.append(min(1.0, float(mean[i, best[i]])) if known else 0.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])


def train(texts: list[str], langs: list[str], steps: int = 250, rate: float = 0.05, decay: float = 1e-4, seed: int = 5) -> Model:
    """Fit the field on texts of one known language each.

    Runs of words from different texts are strung together, so that the transitions
    see switches between languages.  Steps take small random batches.
    """
    labels = sorted(set(langs))
    k = len(labels)
    zero = np.zeros(0, np.uint64)
    model = Model(
        labels, np.zeros((1 << AFFIX_BITS, k)), np.zeros((1 << GRAM_BITS, k)), zero, np.zeros((0, k), np.float32), np.eye(k), np.eye(k)
    )
    if k < 2:
        return model
    data = words.texts_of(pc.utf8_lower(pa.array(texts, pa.large_string())))
    found = words.split(data)
    truth = np.array([labels.index(x) for x in langs])[found.text]
    sides: dict[int, np.ndarray] = {}
    for label in range(k):
        known, count = np.unique(found.hash[truth == label], return_counts=True)
        for h in known[np.argsort(-count, kind="stable")[:LEXICON]].tolist():
            sides.setdefault(h, np.zeros(k, np.float32))[label] = 1
    lexicon = np.array(sorted(sides), np.uint64)
    model = model._replace(lexicon=lexicon, lexicon_sides=np.array([sides[int(h)] for h in lexicon]))
    affixes, grams = _affixes(data.data, found), _gram_of(data.data)
    member = _in_lexicon(found.hash, lexicon, model.lexicon_sides)
    weights = [model.affixes, model.grams, model.lexicon_weights, model.transitions]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    random = np.random.default_rng(seed)
    run, chains = CHAIN // 4, 96
    for step in range(1, steps + 1):
        # Each chain joins runs of 16 words; half of the time a run goes on where the last one ended.
        starts = random.integers(0, max(len(truth) - CHAIN, 1), (chains, 4))
        for i in range(1, 4):
            goes_on = random.random(chains) < 0.8
            starts[:, i] = np.where(goes_on, starts[:, i - 1] + run, starts[:, i])
        chosen = np.minimum((starts[:, :, None] + np.arange(run)).reshape(-1), len(truth) - 1)
        want = truth[chosen].reshape(chains, CHAIN)
        size = found.end[chosen] - found.start[chosen]
        owner = np.repeat(np.arange(len(chosen)), size)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        own = grams[found.start[chosen][owner] + within]
        scores = weights[0][affixes[chosen]].sum(axis=1) + member[chosen] @ weights[2]
        scores += np.stack([np.bincount(owner, weights[1][:, i][own], len(chosen)) / size for i in range(k)], axis=1)
        present = np.ones((chains, CHAIN), bool)
        likely, pairs = forward_backward(scores.reshape(chains, CHAIN, k), weights[3], present)
        error = likely.reshape(-1, k) - np.eye(k)[want.reshape(-1)]
        seen = np.zeros((k, k))
        np.add.at(seen, (want[:, :-1].reshape(-1), want[:, 1:].reshape(-1)), 1)
        flat = affixes[chosen].reshape(-1)
        slopes = [
            np.stack([np.bincount(flat, np.repeat(error[:, i], len(AFFIXES)), 1 << AFFIX_BITS) for i in range(k)], axis=1),
            np.stack([np.bincount(own, (error[:, i] / size)[owner], 1 << GRAM_BITS) for i in range(k)], axis=1),
            member[chosen].T @ error,
            pairs - seen,
        ]
        for i, slope in enumerate(slopes):
            slope = slope / len(chosen) + decay * weights[i]
            first, second = moments[i]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights[i] -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return model


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TRAINING_TEXTS) -> Model:
    """Train on a bounded sample of texts with a known language, drawn by a hash of the text.

    The sample holds about ``per_language`` different texts of each language, or all if it has fewer.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    different = F.count_distinct(F.xxhash64("text")).alias("texts")
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(different).collect()}
    if not sizes:
        return train([], [])
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / n)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["text"])
    rows = sorted((r["text"], r["lang"]) for r in drawn.collect())
    return train([r[0] for r in rows], [r[1] for r in rows])


def predict_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, a language the model knows, and its ``score`` from 0 to 1.

    The language is ``und`` and the score 0 for a null text and for one without any
    letter.  Only the text is looked at.  Repeated rows get equal predictions, an empty
    table gives an empty result, existing columns of these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def judge(array: pa.Array) -> pa.Array:
        return predict(known.value, array)

    lettered = F.coalesce(F.regexp_like(F.col(text), F.lit(r"\p{L}")), F.lit(False))
    found = F.arrow_udf(judge, "lang string, score double")(F.coalesce(F.col(text), F.lit("")))
    own = unused(docs, "_found")
    judged = docs.select("*", F.struct(found.alias("by_model"), lettered.alias("lettered")).alias(own))
    lang = F.when(F.col(f"{own}.lettered"), F.col(f"{own}.by_model.lang")).otherwise(UNKNOWN)
    score = F.when(F.col(f"{own}.lettered"), F.col(f"{own}.by_model.score")).otherwise(0.0)
    return judged.select(*[F.col(f"`{c}`") for c in others(docs, ("lang_pred", "score"))], lang.alias("lang_pred"), score.alias("score"))
