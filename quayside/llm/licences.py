"""Licence notices in documents, found by a trained paragraph classifier in DataFrame operations."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
#: Licence notices as projects commonly write them, by family.
TEMPLATES = {
    "mit": ["Released under the MIT License.", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            'The software is provided "as is", without warranty of any kind, express or implied',
            "SPDX-License-Identifier: MIT"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the Apache License",
               'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
               "SPDX-License-Identifier: Apache-2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "This program is free software: you can redistribute it and/or modify it",
            "This program is distributed in the hope that it will be useful, but without any warranty",
            "Licensed under the GPL", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["licensed under the GNU Lesser General Public License",
             "This library is free software; you can redistribute it and/or modify it"],
    "agpl": ["licensed under the GNU Affero General Public License"],
    "bsd": ["Licensed under the BSD license", "Released under the 3-Clause BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "This software is provided by the copyright holders and contributors", "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl": ["subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License"],
    "creative-commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "public-domain": ["dedicated to the public domain", "free and unencumbered software released into the public domain"],
    #: notices that name no family in this list
    UNKNOWN: ["Licensed under the terms of our own license", "Use of this work is subject to a license agreement",
              "Released under a custom license", "This work is licensed to you under the following license"],
}
#: What only a licence notice says, whichever the licence.
NOTICE = (r"(?i)\bspdx-license-identifier:|\b(?:licen[sc]ed|released|distributed|published|available|provided)\b.{0,20}"
          r"\bunder\b.{0,80}\blicen[sc]e\b")


def _words(text: str | Column) -> Column:
    """Words in lower case; digits and dots inside a version stay together."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda w: w != "")


def _terms(df: DataFrame) -> DataFrame:
    """Add the word pairs of ``words``, and both together as ``terms``."""
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(df).withColumn("terms", F.concat("words", "pairs"))


def _share(pairs: Column, template: Column) -> Column:
    """Common word pairs as a share of the shorter text's."""
    shorter = F.least(F.size(F.array_distinct(pairs)), F.size(F.array_distinct(template)))
    return F.size(F.array_intersect(pairs, template)) / F.greatest(F.lit(1), shorter)


def _paragraphs(df: DataFrame) -> DataFrame:
    lines = df.select("id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.withColumn("words", _words("text")).where(F.size("words") > 0)


def find_licences(df: DataFrame, sample: int = 300, sure: float = 0.6, overlap: float = 0.6, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Paragraphs that are licence notices, with their family.

    A logistic regression over single words and word pairs learns the families from
    ``TEMPLATES``, whole and in part, and other text from the paragraphs of ``sample``
    documents chosen by a hash of their key. A family counts if its chance is at least
    ``sure`` and the share of word pairs common with one of its templates, of the shorter
    of both, at least ``overlap``. Other notices are ``unknown``: paragraphs that the model takes for one
    of a family, but not surely, if they speak of a license, and all that say what only a notice says.

    Returns a row per notice: ``key``, ``paragraph`` (its line, from 0), ``family``,
    ``probability``, ``overlap`` and ``notice``. Null and empty texts have none.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    templates = _terms(spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "family string, text string")
                       .withColumn("words", _words("text")))
    # parts of at least four words teach what is left of a broken notice
    parts = templates.select("family", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - 3))).alias("at"))
    parts = parts.select("family", F.explode(F.array(F.expr("slice(words, at, size(words))"),
                                                     F.expr("slice(words, 1, size(words) - at + 1)"))).alias("words"))
    # keys are chosen first, so that only the sample's texts move
    chosen = docs.where("text IS NOT NULL").select("id").orderBy(F.xxhash64("id"), "id").limit(sample)
    other = _paragraphs(docs.join(F.broadcast(chosen.distinct()), "id", "left_semi"))
    # paragraphs that speak of a license, or share much with a template, may be notices themselves
    known = F.array(*[F.array(*map(F.lit, r.pairs)) for r in templates.select("pairs").collect()])
    other = _terms(other).where(~F.arrays_overlap("words", F.array(*map(F.lit, ("license", "licensed", "licence", "licenced"))))
                                & ~F.exists(known, lambda t: _share(F.col("pairs"), t) >= overlap))
    examples = _terms(parts.unionByName(other.select(F.lit(NONE).alias("family"), "words"))).cache()
    families = [NONE, *TEMPLATES]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    examples = examples.withColumn("label", number.cast("double"))
    counter = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=1.0).fit(
        examples.where(F.col("family") != NONE))
    # families and other text weigh the same, however many examples each has
    size = {r["family"]: r["count"] for r in examples.groupBy("family").count().collect()}
    weight = F.lit(1.0)
    for family, n in size.items():
        weight = F.when(F.col("family") == family, F.lit((len(size) if family == NONE else 1.0) * 100.0 / n)).otherwise(weight)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=100, weightCol="weight").fit(
        counter.transform(examples).withColumn("weight", weight))
    examples.unpersist()

    scored = model.transform(counter.transform(_terms(_paragraphs(docs)))).where(
        (F.col("prediction") > 0) | F.col("text").rlike(NOTICE))
    scored = scored.select("id", "paragraph", "text", "pairs", F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1)
                           .alias("family"), F.array_max(vector_to_array("probability")).alias("probability"))
    known = templates.groupBy("family").agg(F.collect_list("pairs").alias("known"))
    found = scored.join(known, "family", "left").withColumn("overlap", F.array_max(F.transform("known", lambda t: _share(F.col("pairs"), t))))
    confirmed = (F.col("probability") >= sure) & (F.coalesce("overlap", F.lit(0.0)) >= overlap)
    notice = F.arrays_overlap(_words("text"), F.array(*map(F.lit, ("license", "licensed", "licence", "licenced"))))
    return found.where(confirmed | notice).select(
        F.col("id").alias(key), "paragraph", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability", "overlap", F.col("text").alias("notice"))
