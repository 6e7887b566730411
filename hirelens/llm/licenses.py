"""License notices in documents, found by diagonal voting.

Templates are license names and the opening sentences of license notices. All two-word
shingles of a document are joined with the shingles of the templates. A match votes for a
diagonal, the document position at which the template would begin. Votes are added up per
diagonal, neighbouring diagonals of one template merge, so that a few words more or less do
not split a notice, and every merged span is verified: only template positions that follow
each other in the document in the template's order count, each of them once.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import work_root

# Names that count wherever their words stand next to each other: phrase and label.
NAMES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
# Notices that count when most of their wording is there: text and label.
NOTICES = [
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license", "gpl"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
     "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]
# Share of a notice's shingles that a span must hold, and how far diagonals may drift apart.
NOTICE_SHARE = 0.6
DRIFT = 3


def words(text: str) -> Column:
    """Lower-case words of a text column: digits, letters and anything beyond ASCII."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def pair_hashes(found: Column) -> Column:
    """Hash of each word with its successor, from an array of words."""
    bound = F.transform(F.array(found), lambda w: F.struct(
        F.size(w).alias("n"),
        F.when(F.size(w) > 1, F.transform(F.sequence(F.lit(1), F.size(w) - 1),
                                          lambda i: F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1)))).alias("pairs")))
    return bound[0]


def templates(spark) -> DataFrame:
    """(template, label, exact, size, at, hash): a row per shingle position; a few hundred rows in all."""
    rows = [(i, label, i < len(NAMES), len(text.split()) - 1, text.split())
            for i, (text, label) in enumerate(NAMES + NOTICES)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, size int, words array<string>")
    return table.select("template", "label", "exact", "size", F.posexplode(pair_hashes(F.col("words"))["pairs"]).alias("at", "hash"))


def longest_chain(span: list[tuple[int, int]]) -> tuple[int, int]:
    """The most matches of a merged span that follow the template's order, and the first one's place.

    ``span`` holds (diagonal, positions) with the template positions as bits.
    """
    # Of matches at one place the later template position comes first, so that they never chain.
    matches = sorted((diagonal + at, -at) for diagonal, bits in span for at in range(bits.bit_length()) if bits >> at & 1)
    best, near = (0, 0), deque()
    for pos, back in matches:
        while near and pos - near[0][0] > 64 + DRIFT:
            near.popleft()
        votes, first = max(((n, begin) for p, at, n, begin in near
                            if at < -back and abs(p - at - pos - back) <= DRIFT), default=(0, pos))
        near.append((pos, -back, votes + 1, first))
        best = max(best, (votes + 1, first), key=lambda b: b[0])
    return best


def scan(docs: DataFrame) -> DataFrame:
    """One row per input document: doc_id, n_words and ``found``, its verified spans.

    A span has label, exact, first (its first word, from zero) and share, the part of the
    template's shingles it holds. ``exact`` spans are license names, word for word. ``found``
    is empty where there is none. Null texts count as empty. Rows alike in id and text share
    their spans, and other columns are ignored.
    """
    work_root(docs.sparkSession)
    key = ["doc_id", "text_key"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), pair_hashes(words("text")).alias("w"))
    votes = (rows.select(*key, F.posexplode("w.pairs").alias("pos", "hash"))
             .join(F.broadcast(templates(docs.sparkSession)), "hash")
             .withColumn("diagonal", F.col("pos") - F.col("at"))
             .groupBy(*key, "template", "label", "exact", "size", "diagonal")
             # The template positions found, as bits; no template has more than 63.
             .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("held")))
    names = (votes.filter("exact and bit_count(held) = size")
             .select(*key, "label", "exact", F.col("diagonal").alias("first"), F.lit(1.0).alias("share")))

    order = Window.partitionBy(*key, "template").orderBy("diagonal")
    gap = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    notices = (votes.filter("not exact").withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(order))
               .groupBy(*key, "template", "label", "exact", "size", "run")
               .agg(F.bit_or("held").alias("held"), F.collect_list(F.struct("diagonal", "held")).alias("span"))
               .filter(F.bit_count("held") / F.col("size") >= NOTICE_SHARE)
               .withColumn("chain", F.udf(longest_chain, "votes int, first int")("span")).withColumn("share", F.col("chain.votes") / F.col("size"))
               .filter(F.col("share") >= NOTICE_SHARE)
               .select(*key, "label", "exact", F.col("chain.first").alias("first"), "share"))
    spans = (names.unionByName(notices).groupBy(*key)
             .agg(F.array_sort(F.collect_list(F.struct("first", "label", "exact", "share"))).alias("found")))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words("text")).cast("long").alias("n_words"))
    same = [sizes["doc_id"].eqNullSafe(spans["doc_id"]), sizes["text_key"] == spans["text_key"]]
    return (sizes.join(spans, same, "left")
            .select(sizes["doc_id"], "n_words", F.coalesce("found", F.array().cast(spans.schema["found"].dataType)).alias("found")))
