"""Licence scan by a positional index of rare licence words.

Each template's rarest words (by their document frequency over the whole corpus) are indexed
with their positions. A file's own rare licence words are looked up there; postings that agree on
where the template would start in the file are counted, and a template that is found so must also
have its key phrases in the file. Column expressions only, all inside the file's row.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import let, read_documents, without

# What separates words: every ASCII character that is neither letter nor digit.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, text, key phrases): opening sentences and usual notices of common licences.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", ("permission is hereby granted free of charge", "without restriction")),
    ("mit", "released under the MIT License", ("mit license",)),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", ("apache license", "version 2 0")),
    ("apache", "licensed under the Apache License, Version 2.0", ("apache license", "version 2 0")),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", ("free software", "gnu general public license")),
    ("gpl", "licensed under the GNU General Public License", ("gnu general public license",)),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms", "conditions are met")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    ("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

# Phrases that name a licence by themselves.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Share of a template's words that is indexed (the rarest ones), and of these that must be in place.
INDEXED, IN_PLACE = 0.5, 0.6


def words_of(text: Column) -> Column:
    """Words of a text, with ASCII letters in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def _split(text: str) -> list[str]:
    return [w for w in re.split(NO_WORD, text.lower()) if w]


def word_rarity(words: DataFrame, column: str) -> dict[str, float]:
    """Inverse document frequency of every word of the templates, over all rows."""
    vocabulary = sorted({w for _, text, _ in TEMPLATES for w in _split(text)})
    found = words.select(F.explode(F.array_intersect(column, F.array(*map(F.lit, vocabulary)))).alias("word"))
    n_files = words.count()
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: math.log((1 + n_files) / (1 + counts.get(w, 0))) for w in vocabulary}


def build_index(rarity: dict[str, float]) -> tuple[dict[str, list[tuple[int, int]]], list[int]]:
    """Postings (template, position) of each template's rarest words, and their number by template."""
    postings: dict[str, list[tuple[int, int]]] = {}
    sizes = []
    for number, (_, text, _) in enumerate(TEMPLATES):
        words = _split(text)
        order = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
        rare = order[: max(3, math.ceil(INDEXED * len(words)))]
        sizes.append(len(rare))
        for i in rare:
            postings.setdefault(words[i], []).append((number, i))
    return postings, sizes


def _in_place(starts: Column) -> Column:
    """Length of the longest run of equal values in a sorted array."""
    first = F.struct(F.lit(None).cast("long").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(a: Column, x: Column) -> Column:
        run = F.when(a["last"] == x, a["run"] + 1).otherwise(1)
        return F.struct(x.alias("last"), run.alias("run"), F.greatest(a["best"], run).alias("best"))

    return F.aggregate(starts, first, step, lambda a: a["best"])


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Find licences in each whole text.

    New columns, replacing input columns of the same names: ``n_words``; ``named`` (places where
    a phrase of ``NAMES`` stands: array of label and first word, counted from 0); ``templates``
    (array of label and share of the template's indexed words found in place). A null or empty
    text has no words and empty arrays; repeated rows are scanned alike; an empty table gives an
    empty table."""
    rows = without(df, ["n_words", "named", "templates"])
    postings, sizes = build_index(word_rarity(rows.select(words_of(F.col(text)).alias("words")), "words"))
    wanted = sorted({*postings, "license"})
    index = F.create_map(*[
        x for word in sorted(postings)
        for x in (F.lit(word), F.array(*[F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")) for t, p in postings[word]]))
    ])

    def scan(words: Column) -> Column:
        placed = F.filter(
            F.transform(words, lambda w, i: F.when(w.isin(wanted), F.struct(w.alias("w"), i.alias("i")))), lambda x: x.isNotNull()
        )
        return let(placed, lambda hits: F.struct(
            F.size(words).cast("long").alias("n_words"), named(words, hits).alias("named"), found(words, hits).alias("templates")
        ))

    def named(words: Column, hits: Column) -> Column:
        def start(x: Column) -> Column:
            before = F.get(words, x["i"] - 1)
            gpl = (before == "public") & (F.get(words, x["i"] - 2) == "general")
            return F.when(before.isin("mit", "apache"), F.struct(before.alias("label"), (x["i"] - 1).alias("word"))).when(
                gpl, F.struct(F.lit("gpl").alias("label"), (x["i"] - 2).alias("word"))
            )

        return F.filter(F.transform(F.filter(hits, lambda x: x["w"] == "license"), start), lambda x: x.isNotNull())

    def found(words: Column, hits: Column) -> Column:
        looked_up = F.flatten(F.transform(
            F.filter(hits, lambda x: x["w"].isin(sorted(postings))),
            lambda x: F.transform(index[x["w"]], lambda p: F.struct(p["t"].alias("t"), (x["i"] - p["p"]).cast("long").alias("start"))),
        ))

        def match(starts: Column, number: int) -> Column:
            label, _, phrases = TEMPLATES[number]
            own = F.transform(F.filter(starts, lambda s: s["t"] == number), lambda s: s["start"])
            spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
            return let(_in_place(F.array_sort(own)) / sizes[number], lambda share: F.when(
                (share >= IN_PLACE) & reduce(and_, [spaced.contains(f" {p} ") for p in phrases]),
                F.struct(F.lit(label).alias("label"), share.alias("share")),
            ))

        def verified(starts: Column) -> Column:
            return F.filter(F.array(*[match(starts, t) for t in range(len(TEMPLATES))]), lambda x: x.isNotNull())

        nothing = F.array().cast("array<struct<label:string,share:double>>")
        return F.when(F.size(hits) == 0, nothing).otherwise(let(looked_up, verified))

    return rows.withColumn("named", let(words_of(F.col(text)), scan)).withColumns({
        "n_words": F.col("named.n_words"), "templates": F.col("named.templates"), "named": F.col("named.named"),
    })


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: where they are named, and which labels hold.

    ``score`` is 1 if a licence is named, else the best share of a template found in place."""
    docs = scan_licenses(read_documents(spark, data_dir, "doc_id", "text"))
    starts, names = F.col("named.word"), F.array_distinct(F.col("named.label"))
    return docs.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(names), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, F.col("templates.label"))), ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("templates.share")), F.lit(0.0))).alias("score"),
    )
