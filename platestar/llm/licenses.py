"""Find license notices and license texts inside documents by diagonal voting.

Every run of three words is hashed, in the documents and in the templates, and Spark
joins the two.  A match between place ``p`` of a document and place ``q`` of a template
votes for the diagonal ``p - q``: the place where that template would start.

A short phrase counts where all of its runs vote for one diagonal, which is where its
words stand consecutively.  A longer text may have been edited, which moves the rest of
it to a neighbouring diagonal, so neighbouring diagonals are merged into one span.  The
span is then verified: enough of the template's words must lie in matched runs, and
enough of the span's words too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platestar.llm import words
from platestar.session import BROADCAST_ROWS, stage

GRAM = 3
# Words that an edit may insert or leave out at one place of a longer text.
DRIFT = 8
# Least share of words in matched runs, both of the template and of the span.
SHARE = 0.7

# Phrases that name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# More notices, which must stand there word by word.
NOTICES = {
    "mit license copyright": "mit",
    "licensed under the apache license": "apache",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "eclipse public license": "epl",
    "bsd 2 clause license": "bsd-2",
    "bsd 3 clause license": "bsd-3",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "dedicated to the public domain": "public-domain",
}

# Opening paragraphs of licenses, which are found with edits too.
TEXTS = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions""": "mit",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies""": "isc",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer""": "bsd",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation""": "gpl",
    """you may not use this file except in compliance with the License. You may obtain a copy of the License
    at http://www.apache.org/licenses/LICENSE-2.0""": "apache-2",
}

# Templates of more words than this are texts, which may differ in a few places.
PHRASE_WORDS = 12


def _words(texts: words.Texts) -> words.Words:
    return words.split(words.lowered(texts), words.SIGNS)


def word_grams(array: pa.Array) -> pa.Array:
    """Hash of every run of three words of each text, in order; lower and upper case count as equal."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for at, upto in words.chunks(array):
        found = _words(words.texts_of(array.slice(at, upto - at)))
        hashes, first = words.windows(found, GRAM)
        values.append(hashes)
        sizes.append(np.bincount(found.text[first], minlength=upto - at))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64)))


def count_words(array: pa.Array) -> pa.Array:
    """Number of words of each text."""
    counts = [np.zeros(0, np.int64)]
    for at, upto in words.chunks(array):
        data, limits = words.texts_of(array.slice(at, upto - at))
        counts.append(np.bincount(words.runs(~words.SIGNS[data], limits)[0], minlength=upto - at))
    return pa.array(np.concatenate(counts))


def template_grams(spark, templates: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """One row per place of every template (text, label, whether it is a base phrase)."""
    texts = pa.array([text for text, _, _ in templates], pa.string())
    rows = []
    for i, (grams, n_words) in enumerate(zip(word_grams(texts).to_pylist(), count_words(texts).to_pylist(), strict=True)):
        if not grams:
            raise ValueError(f"a template needs {GRAM} words at least: {templates[i][0]!r}")
        rows += [(gram, i, place, n_words, *templates[i][1:]) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int, length int, label string, base boolean")


def find_spans(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """Verified places of templates in ``texts`` (``text_id``, ``text``).

    One row per place: ``text_id``, ``label``, ``base``, ``start``, ``end`` (words from 0, end
    excluded) and ``share``, the share of the template that is there.
    """
    runs = texts.select("text_id", F.posexplode(F.arrow_udf(word_grams, "array<bigint>")("text")).alias("at", "gram"))
    if grams.count() <= BROADCAST_ROWS:
        grams = F.broadcast(grams)
    of_template = ["text_id", "template", "length", "label", "base"]
    # Equal texts vote once.
    votes = runs.join(grams, "gram").select(*of_template, (F.col("at") - F.col("place")).alias("diagonal"), "place").distinct()
    lines = votes.groupBy(*of_template, "diagonal").agg(F.count("*").alias("n"), F.sort_array(F.collect_set("place")).alias("places"))
    lines = stage(lines, "diagonals")
    phrases = lines.where((F.col("length") <= PHRASE_WORDS) & (F.col("n") == F.col("length") - (GRAM - 1)))
    phrases = phrases.select("text_id", "label", "base", F.col("diagonal").alias("start"), (F.col("diagonal") + F.col("length")).alias("end"), F.lit(1.0).alias("share"))

    order = Window.partitionBy("text_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    merged = lines.where(F.col("length") > PHRASE_WORDS).withColumn("_apart", apart.cast("int"))
    merged = merged.withColumn("_span", F.sum("_apart").over(order))
    # The words of the template and of the document that lie in matched runs.
    reach = F.array(*[F.lit(i) for i in range(GRAM)])
    merged = merged.withColumn("place", F.explode("places")).withColumn("_word", F.explode(F.transform(reach, lambda i: F.col("place") + i)))
    spans = merged.groupBy(*of_template, "_span").agg(
        F.count_distinct("_word").alias("n_template"),
        F.count_distinct(F.col("_word") + F.col("diagonal")).alias("n_document"),
        F.min(F.col("_word") + F.col("diagonal")).alias("start"),
        (F.max(F.col("_word") + F.col("diagonal")) + 1).alias("end"),
    )
    share = F.col("n_template") / F.col("length")
    spans = spans.where((share >= SHARE) & (F.col("n_document") >= SHARE * (F.col("end") - F.col("start"))))
    return phrases.union(spans.select("text_id", "label", "base", "start", "end", share.alias("share")))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    others: Mapping[str, str] = {**NOTICES, **TEXTS},
    key: str = "doc_id",
) -> DataFrame:
    """One row per document: its key and the licenses that its text names or contains.

    ``n_words``; ``n_base``, the number of places of ``phrases``; ``first_word`` and
    ``last_word``, their smallest and largest start (null without any); ``base_labels``, their
    labels; ``labels``, those of ``others`` too (both distinct, sorted and comma-joined, empty
    if none); ``score``, the largest share of a template that was found, 0 if none.  Case
    and signs between words don't count.  A null text counts as an empty one; null keys and
    repeated rows stay as they are; other columns are ignored; an empty table gives no rows.
    """
    templates = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in others.items()]
    # Texts are named by 128 bits; equal texts have equal licenses, and texts stay where they are.
    named = docs.select(F.col(f"`{key}`").alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    named = named.withColumn("text_id", F.md5("text"))
    spans = find_spans(named, template_grams(docs.sparkSession, templates))
    start = F.when(F.col("base"), F.col("start")).cast("long")
    found = spans.groupBy("text_id").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = named.select("_key", "text_id", F.arrow_udf(count_words, "bigint")("text").alias("n_words"))
    # A table of its own: small ones are broadcast, and copies of one text don't meet in one task.
    found = stage(found, "licenses")
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    joined = counted.join(found, "text_id", "left").na.fill(none)
    return joined.select(F.col("_key").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
