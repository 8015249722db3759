"""Find licence notices: exact phrases, and text blocks that contain a known notice.

A block is a run of words a little longer than the template, wherever lines end.  It
matches if it has at least ``CONTAINMENT`` of the template's distinct words, and all
of those that name the licence.  The search is a set-similarity join: template words
are ordered from the rarest in the collection on, so a matching block has one of the
first few of them, and only blocks around such a word are compared at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import bound
from tidepool.sources.tables import read_table

CONTAINMENT = 0.8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# "Released under the ... License" says nothing without the name.
NAMES = frozenset("apache attribution bsd cc commons creative gnu mit mozilla nc".split())

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Opening words of common licence notices.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution"),
]


def words_of(text: Column) -> Column:
    """Lower-case words: ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places, from 0, where the words of ``phrase`` follow each other."""
    first, *rest = phrase.split()

    def start(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found &= F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return F.when(found, i.cast("long"))

    return F.array_compact(F.transform(words, start))


def _template_matches(docs: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``row_key, label, share`` of every block that holds enough of a template's words."""
    spark = docs.sparkSession
    notices = [(label, [word for word in re.split(NOT_WORD, text.lower()) if word]) for label, text in templates]
    vocabulary = sorted({word for _, words in notices for word in words})
    known = F.array_intersect(words_of(F.col("text")), F.lit(vocabulary))
    # At most one count per template word reaches the driver.
    counts = dict(docs.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    rank = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}

    rows, rare, reach = [], set(), 0
    for label, notice in notices:
        # Room for as many other words as may be missing.
        width = -int(-len(notice) // threshold)
        reach = max(reach, width - 1)
        words = sorted(set(notice), key=rank.__getitem__)
        need = -int(-threshold * len(words) // 1)
        names = [word for word in words if word in NAMES]
        for word in names[:1] or words[:len(words) - need + 1]:
            rare.add(word)
            rows.append((rank[word], label, need, width, [rank[w] for w in names], [rank[w] for w in words]))
    prefixes = spark.createDataFrame(rows, "first int, label string, need int, width int, names array<int>, words array<int>")

    ranks = F.create_map(*(x for word, i in rank.items() for x in (F.lit(word), F.lit(i))))

    def around(words: Column) -> Column:
        """Ranks of the words near each rare word, and its place among them, from 1."""
        def near(word: Column, i: Column) -> Column:
            start = F.greatest(i + 1 - reach, F.lit(1))
            held = F.transform(F.slice(words, start, F.lit(2 * reach + 1)), lambda w: ranks[w])
            return F.when(word.isin(sorted(rare)), F.struct(ranks[word].alias("first"), (i + 2 - start).alias("at"), held.alias("held")))
        return F.array_compact(F.transform(words, near))

    # A quick look for the rare words spares most texts the cut into words.
    edge = NOT_WORD.removesuffix("+")
    pairs = docs.where(F.lower("text").rlike(f"(?:^|{edge})(?:{'|'.join(sorted(rare))})(?:$|{edge})")) \
        .select("row_key", F.inline(bound(words_of(F.col("text")), around))).join(F.broadcast(prefixes), "first")
    common = F.expr("""array_max(transform(
        transform(sequence(greatest(1, at - width + 1), at), start -> slice(held, start, width)),
        block -> if(size(array_except(names, block)) = 0, size(array_intersect(block, words)), 0)))""")
    return pairs.where("size(array_except(names, held)) = 0 AND size(array_intersect(held, words)) >= need") \
        .withColumn("common", common).where("common >= need") \
        .select("row_key", "label", (F.col("common") / F.size("words")).alias("share"))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = CONTAINMENT) -> DataFrame:
    """Words, phrase places, labels and score of every document.

    ``n_base`` counts the places of the phrases in ``PHRASES``; ``first_word`` and
    ``last_word`` are their smallest and largest start, or null.  ``labels`` joins the
    labels of phrases and templates.  ``score`` is 1 with a phrase, else the largest
    share of a template found in a block, else 0.  A null text has no words.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    none = F.array().cast("array<array<bigint>>")
    places = bound(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n"),
        F.when(F.array_contains(words, "license"), F.array(*(_phrase_starts(words, p) for p in PHRASES.values())))
        .otherwise(none).alias("starts")))
    named = F.array_compact(F.array(*(F.when(F.size(F.get("p.starts", F.lit(i))) > 0, F.lit(label)) for i, label in enumerate(PHRASES))))
    base = docs.select("doc_id", "row_key", places.alias("p")) \
        .select("doc_id", "row_key", F.col("p.n").alias("n_words"), F.flatten("p.starts").alias("starts"), named.alias("named"))
    found = _template_matches(docs, templates, threshold).groupBy("row_key") \
        .agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        F.array_join(F.array_sort("named"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", more)), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
