"""License notices in texts, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words and joined with license templates: a
block matches where it contains nearly all distinct words of a template. Words are
ordered by how often they occur in all texts. A match must then contain one of the few
rarest words of its template, so only blocks around such words are looked at (prefix
filter). Of those, blocks with too few known words (length filter) or too few left
after the first shared word (positional filter) are dropped before words are compared.

Short phrases are templates too. They also have to stand in the text word by word.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.text_columns import lower_ascii

#: Runs of digits, letters and all characters beyond ASCII, in texts whose A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that stand for a license statement by themselves, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Sentences by which texts or programs name their license.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-program": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
}

#: Words of a block and from one block to the next. A run of up to ``BLOCK - STEP + 1`` words lies whole in a block.
BLOCK, STEP = 64, 32
#: Share of a template's distinct words that a block must contain.
CONTAINED = 0.9


def words_of(text: Column) -> Column:
    """The words of a text, with only A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _template_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def word_order(texts: DataFrame, known: list[str]) -> list[str]:
    """The template words ``known``, the rarest in all ``texts`` (column ``words``) first."""
    counts = texts.select(F.explode("words").alias("word")).filter(F.col("word").isin(known)).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counts.collect()}
    return sorted(known, key=lambda word: (found.get(word, 0), word))


def prefix_index(spark: SparkSession, order: list[str], contained: float) -> DataFrame:
    """One row per template and each of its rarest words, one of which every match contains.

    Words are numbered from 1 by ``order``. The size is bounded by that of the templates.
    """
    place = {word: i for i, word in enumerate(order, 1)}
    rows = []
    for label, text, phrase in [(b, a, True) for a, b in PHRASES.items()] + [(a, b, False) for a, b in NOTICES.items()]:
        run = [place[word] for word in _template_words(text)]
        words = sorted(set(run))
        needed = math.ceil(contained * len(words) - 1e-9)
        rows += [(first, label, words, needed, run if phrase else None) for first in words[:len(words) - needed + 1]]
    return spark.createDataFrame(
        rows, "first int, label string, template array<int>, needed int, phrase array<int>")


def _blocks(order: list[str], rare: list[str]) -> Column:
    """Blocks of ``words`` that contain a ``rare`` word: their start and the numbers of their words, 0 for unknown."""
    numbers = F.array(*[F.lit(word) for word in order])
    steps = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), F.floor(i / STEP).cast("int"))),
                     lambda s: s.isNotNull())
    starts = F.flatten(F.transform(F.array_distinct(steps), lambda s: F.array(s - 1, s)))
    return F.transform(F.filter(F.array_distinct(starts), lambda s: s >= 0), lambda s: F.struct(
        (s * STEP).alias("start"),
        F.transform(F.slice("words", s * STEP + 1, F.lit(BLOCK)),
                    lambda w: F.when(w.isin(order), F.array_position(numbers, w)).otherwise(0).cast("int")).alias("run")))


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """Per document its number of words and all license statements in it.

    ``phrases`` lists every place of a phrase: ``label`` and ``word``, the number of its
    first word from 0. ``notices`` lists the blocks that match a notice: ``label``, ``word``
    (where the block begins) and ``share``, the part of the notice's words that it contains.
    Null and empty texts have no words and empty lists. Rows are treated one by one, so
    repeated rows and null keys are returned as often as they occur.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[key].alias("key"), words_of(docs[text]).alias("words"))
    known = sorted({word for t in [*PHRASES, *NOTICES.values()] for word in _template_words(t)})
    order = word_order(texts, known)
    index = prefix_index(spark, order, contained)
    firsts = sorted({row["first"] for row in index.select("first").collect()})

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "key",
                            F.size("words").cast("long").alias("n_words"),
                            _blocks(order, [order[i - 1] for i in firsts]).alias("blocks"))
    blocks = numbered.select("row", "key", "n_words", F.explode_outer("blocks").alias("block")).select(
        "row", "key", "n_words", F.col("block.start").alias("start"), F.col("block.run").alias("run"),
        F.array_sort(F.array_distinct(F.filter("block.run", lambda n: n > 0))).alias("words"))
    rarest = F.array_intersect("words", F.array(*[F.lit(i) for i in firsts]))
    joined = blocks.withColumn("first", F.explode_outer(rarest)).join(F.broadcast(index), "first", "left")

    shared = F.array_intersect("template", "words")
    left = F.least(F.size("template") - F.array_position("template", F.col("first")),
                   F.size("words") - F.array_position("words", F.col("first"))) + 1
    matches = ((F.size("words") >= F.col("needed")) & (left >= F.col("needed"))
               & (F.element_at(shared, 1) == F.col("first")) & (F.size(shared) >= F.col("needed")))
    places = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(STEP)),
                 lambda i: F.slice("run", i, F.size("phrase")) == F.col("phrase")),
        lambda i: F.struct("label", (F.col("start") + i - 1).cast("long").alias("word")))
    notice = F.struct("label", F.col("start").cast("long").alias("word"),
                      (F.size(shared) / F.size("template")).alias("share"))
    found = joined.select("row", "key", "n_words",
                          F.when(matches & F.col("phrase").isNotNull(), places).alias("places"),
                          F.when(matches & F.col("phrase").isNull(), notice).alias("notice"))
    return found.groupBy("row", "key", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("places"))).alias("phrases"),
        F.array_sort(F.collect_list("notice")).alias("notices")).select(
        F.col("key").alias(key), "n_words", "phrases", "notices")


def license_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, first and last place, labels and the best match of what ``license_notices`` returns."""
    labels = F.array_join(F.array_sort(F.array_distinct(F.concat("phrases.label", "notices.label"))), ",")
    share = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select(
        key, "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        labels.alias("labels"), share.alias("score"))
