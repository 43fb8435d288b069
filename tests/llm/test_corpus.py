"""Extraction, URL rules, near copies, mixing, token files, packing and the pipeline.

All texts, pages and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platestar.llm import extraction, mixing, near_copies, packing, rans, token_files, tokens, url_filter, words
from tests.llm.test_texts import ODD, prose


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<script>a()", ""),
        (
            '<nav><a href=/>Home</a></nav><header>Site</header><article><header><h1>Title</h1></header><p>One,\n two<br>t<b>hr</b>ee'
            '<p>Four<aside>Also</aside><div class="comments"><p>I, me, mine</div></article><footer>End</footer>',
            "Title One, two three Four",
        ),
        (
            '<div id="sidebar"><p>Side, side, side, side</div><div><h2>Head</h2><p>Some words, more words.</p><p>And more.</p></div>'
            '<form><p>Your name, please</form><div class="cookie-notice">We use cookies</div>',
            "Head Some words, more words. And more.",
        ),
        ("<div>" * 5000 + "deep" + "</p>" * 5000, "deep"),
    ],
)
def test_main_text(html, text):
    assert extraction.main_text(html) == text


def test_extraction_of_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>\u00e4b", "old"), (1, "<p>\u00e4b", "old"), (None, None, None)], "page_id int, html string, text string")
    assert sorted(map(tuple, extraction.extract_text(pages).collect()), key=str) == [(1, "äb", 2), (1, "äb", 2), (None, "", 0)]
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    urls = {
        "http://B.NET/x": ("b.net", "/x", "net/", "block"),
        "http://a.example.net/en/1?q=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "x://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://shop.org/fr/a": ("shop.org", "/fr/a", "org/fr/", "allow"),
        "https://www.casino-bonus.org/en/1": ("www.casino-bonus.org", "/en/1", None, "block"),
        "https://city-museum.org/en/1": ("city-museum.org", "/en/1", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://long.org/" + "a" * 50_000: ("long.org", "/" + "a" * 50_000, None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def edited(text: str, changes: int, seed: int) -> str:
    draw, out = random.Random(seed), text.split(" ")
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"w{draw.randrange(10**6)}"
    return " ".join(out)


def test_cells_never_differ_more_than_the_shingles():
    texts = [edited(prose(400, seed=1), changes, changes) for changes in (0, 1, 5, 20, 100)] + ["", "one"]
    text, shingle, _ = near_copies.shingles(words.texts_of(pa.array(texts)))
    cells = near_copies.odd_cells(text, shingle, len(texts)).view(np.uint64)
    sets = [set(shingle[text == i].tolist()) for i in range(len(texts))]
    for i, one in enumerate(sets):
        for j, two in enumerate(sets):
            apart = int(np.bitwise_count(cells[i] ^ cells[j]).sum())
            assert apart <= len(one ^ two) and apart % 2 == len(one ^ two) % 2


def plain_groups(texts: list[str]) -> list[int]:
    group = list(range(len(texts)))
    for a, b in near_copies.similar_pairs(texts):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    """A large family of copies with few to many edits exercises buckets of every kind."""
    texts = [prose(120, 1)] * 5 + [edited(prose(120, 1), i % 6, i) for i in range(70)]
    texts += [prose(100, 50 + i) for i in range(20)] + ["a b", "a  b", "a b c", "", " ", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit("mine"))
    got = {r["doc_id"]: r["group_id"] for r in near_copies.group_copies(df).collect()}
    assert [got[i] for i in range(len(texts))] == plain_groups(texts)
    kept = near_copies.drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_groups(texts)))


def test_near_copies_of_odd_rows(spark):
    rows = [(1, "same key, first text"), (1, "same key, other words"), (2, None), (3, ""), (None, "no key at all"), (4, ODD[6]), (4, ODD[6])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_copies.group_copies(df).count() == len(rows)
    assert near_copies.drop_copies(df).count() == 5
    assert near_copies.drop_copies(df.limit(0)).count() == 0


def test_registers_estimate_similarity():
    draw = np.random.default_rng(2)
    shared, own = draw.integers(0, 1 << 44, 800).astype(np.uint64), draw.integers(0, 1 << 44, (2, 100)).astype(np.uint64)
    sets = [np.concatenate([shared, o]) for o in own]
    text = np.repeat([0, 1], 900)
    both = near_copies.sketch(text, np.concatenate(sets), np.ones(1800), 2)
    assert abs((both[0] == both[1]).mean() - 0.8) < 0.12


def test_fill_to_caps():
    assert mixing.fill_to_caps([3, 1, 2], [100, 100, 100], 120) == [60, 20, 40]
    assert mixing.fill_to_caps([3, 1, 2], [30, 100, 100], 120) == [30, 30, 60]
    assert mixing.fill_to_caps([3, 1, 2], [10, 10, 10], 120) == [10, 10, 10]
    assert mixing.fill_to_caps([], [], 0) == []


def test_mix_meets_its_targets(spark):
    rows = [(i, ("b", "a", None, "é")[i % 4], prose(5 + i * 7 % 90, i)) for i in range(800)] + [(900, "a", None), (901, "empty", ""), (None, "a", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("mine"))
    mixed = mixing.mix_sources(docs).cache()
    assert mixed.count() == len(rows)
    per = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    for r in per:
        assert abs(r["taken"] - r["target"]) <= max(5, 0.005 * r["target"]) and r["target"] <= 2 * r["size"]
    assert abs(sum(r["target"] for r in per) - 1.5 * sum(r["size"] for r in per)) < 1
    assert mixed.where("taken > 2 * size").isEmpty()
    corpus = mixing.mixed_corpus(docs)
    assert corpus.columns == docs.columns and corpus.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_very_long_document_does_not_end_the_sample(spark):
    docs = spark.range(2001).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    docs = docs.withColumn("text", F.expr("repeat('w ', if(doc_id < 2000, 400, 400000))"))
    for seed in range(4):
        got = mixing.mix_sources(docs, share=0.3, seed=seed).agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).first()
        assert 0 <= got["target"] - got["taken"] < 400


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 300_000])
def test_coded_ids_come_back(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 50_000).astype(np.uint16)
    table = rans.make_table(ids)
    payload, marks = rans.encode(ids, table, block=70_000)
    assert (rans.decode(payload, marks, n, table) == ids).all()
    if n > 70_000:
        assert (rans.decode_block(payload[marks[1].byte : marks[2].byte], 70_000, table, marks[1].crc32) == ids[70_000:140_000]).all()
        with pytest.raises(ValueError):
            rans.decode(payload[:-4] + b"abcd", marks, n, table)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


TRICKY = ["it's, isn't.it 'd", "a  b\n\n c \t d", "x\u00a0y\u2003 z\x1cq", "1.5, 2,.,", "ÄÖ. ß, 日本,. <|endoftext|>", "  lead", "trail  ", "a.\u0301b,", "a  <|endoftext|>b<|endoftext|><|endoftext|> c <|endof"]


def test_ids_equal_the_library(library):
    encoder = tokens.encoder(tokens.vocabulary_path())
    for text in [*TRICKY, *ODD, prose(200, 9)]:
        assert encoder.ids(text).tolist() == library(text)


def test_ids_equal_the_library_wherever_signs_meet_words(library):
    encoder, draw = tokens.encoder(tokens.vocabulary_path()), random.Random(5)
    parts = [*"aZéß漢 12²½Ⅷ_'’.,;-!$\n\t\u3000\u0301٣ſ", "'s", "'ll", " the", " don't", "  ", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert encoder.ids(text).tolist() == library(text), repr(text)


def test_token_files_round_trip(spark, tmp_root, library):
    rows = [(i, t) for i, t in enumerate([*TRICKY, *ODD, prose(300, 4)])][::-1] + [(3, "again"), (None, "first")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("mine"))
    token_files.write_tokens(docs, f"{tmp_root}/tokens", segment=500)
    got = token_files.read_tokens(spark, f"{tmp_root}/tokens", with_ids=True).orderBy("start").collect()
    keys = [r["key"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(got) == len(rows)
    start = 0
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == start and r["n_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(r["ids"])
        start += len(ids)
    assert sorted((r["key"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == sorted((k or -1, [*library(t), 2]) for k, t in rows)
    token_files.write_tokens(docs.limit(0), f"{tmp_root}/none")
    assert token_files.read_tokens(spark, f"{tmp_root}/none").count() == 0


def test_packed_pieces_cover_every_id_once(spark, library):
    texts = [*TRICKY, *ODD, *(prose(20 + 37 * i % 900, i) for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for doc, text in enumerate(texts):
        ids, at = [*library(text), 0], 0
        for p in sorted(by_doc[doc], key=lambda p: p["start"]):
            own = np.array(ids[at : at + p["length"]], "<u4")
            assert (p["start"], p["ids_crc32"], p["doc_tokens"]) == (at, zlib.crc32(own.tobytes()), len(ids))
            at += p["length"]
        assert at == len(ids)
    used = padded = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 1024 and len(own) <= packing.SEGMENTS
        used, padded = used + at, padded + own[0]["padded_length"]
    assert padded <= 1.01 * used
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_instruction_examples_stay_whole_within_all_limits():
    draw = np.random.default_rng(4)
    size = draw.integers(1, 900, 400)
    demands = np.stack([size, draw.integers(1, 4, 400), (size * draw.random(400)).astype(int)], axis=1)
    limits = packing.Limits(1024, 6, 500)
    bins = packing.pack_examples(demands, limits)
    assert sorted(i for b in bins for i in b) == list(range(400))
    for b in bins:
        assert len(b) == 1 or (demands[b].sum(axis=0) <= limits).all()
    least = (demands.sum(axis=0) / limits).max()
    assert len(bins) <= 1.15 * least + 1 + (demands > limits).any(axis=1).sum()


def test_conversations_are_packed_whole_under_three_limits(spark, library):
    """The limit on loss-bearing tokens binds: answers are most of each made-up conversation."""
    rows = [(i, role, prose(5 + (i * 7 + n) % 40, i) if role != "user" else "why?") for i in range(300) for n, role in enumerate(["user", "assistant"] * (1 + i % 3))]
    turns = spark.createDataFrame([*rows, (None, "user", None), (7, None, "")], "conv_id long, role string, text string")
    limits = packing.Limits(900, 40, 300)
    placed = packing.pack_whole_examples(packing.count_examples(turns).coalesce(1), limits).collect()
    by_id = {r["conv_id"]: r for r in placed}
    assert len(placed) == 301 and tuple(by_id[None])[1:4] == (1, 1, 0)
    own = [(role, len(library(text)) + 1) for i, role, text in rows if i == 8]
    assert tuple(by_id[8])[1:4] == (sum(n for _, n in own), len(own), sum(n for role, n in own if role == "assistant"))
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append(r)
    sums = []
    for own in sequences.values():
        sums.append([sum(r[name] for r in own) for name in ("tokens", "segments", "loss_tokens")])
        assert len(own) == 1 or all(n <= limit for n, limit in zip(sums[-1], limits, strict=True))
        ordered = sorted(own, key=lambda r: r["offset"])
        assert [r["offset"] for r in ordered] == [sum(x["tokens"] for x in ordered[:i]) for i in range(len(ordered))]
    least = np.sum(sums, axis=0) / limits
    assert least.argmax() == 2 and len(sums) <= 1.25 * least[2] + 1
    assert packing.pack_whole_examples(packing.count_examples(turns.limit(0))).count() == 0


def test_pipeline_stages_follow_each_other(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        assert docs.columns == before and docs.count() > 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
