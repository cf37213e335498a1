"""Licence notices in documents: a trained paragraph classifier, confirmed by known notices.

A sparse logistic regression over one- and two-word terms tells licence families from
ordinary paragraphs. It learns from known notices, from parts of them, and from all of the
corpus's own paragraphs. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.config import materialize

#: Short notices by licence family, as projects commonly write them.
NOTICES = {
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation.",
             "Licensed under the GNU Affero General Public License, version 3."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Use of this source code is governed by a BSD-style license.",
            "Released under the BSD 3-Clause License."],
    "cc": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License "
            "2.0 which is available at the Eclipse Foundation.",
            "Licensed under the Eclipse Public License, version 2.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the ISC License."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation.",
             "Licensed under the GNU Lesser General Public License, version 3."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Released under the Unlicense."],
}
#: Terms that name a family. A notice that holds one is only confirmed by a paragraph that does, too.
NAMES = {"agpl": ["affero"], "apache": ["apache"], "bsd": ["bsd"], "cc": ["cc", "commons"], "epl": ["eclipse"],
         "gpl": ["gnu general"], "isc": ["isc"], "lgpl": ["lesser"], "mit": ["mit"], "mpl": ["mozilla"],
         "unlicense": ["unlicense"]}
UNKNOWN = "unknown"
#: What all ordinary paragraphs together weigh in training, where a copy of a notice weighs 1.
ORDINARY_WEIGHT = 10_000
#: Share of ordinary paragraphs that may pass the probability limit.
FALSE_SHARE = 0.001
#: Share of a notice's terms that a paragraph must hold to be confirmed.
CONFIRMED = 0.6


def terms(text: str | Column) -> Column:
    """The distinct words and word pairs of a text, A-Z folded, letters and digits only."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def with_pairs(words: Column) -> Column:
        pairs = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.concat(words, F.zip_with(
            F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda one, two: F.concat_ws(" ", one, two))))

    # As a lambda's argument the words are found once, not again wherever they are named.
    return F.transform(F.array(found), with_pairs)[0]


#: A line that was wrapped: 40 to 100 characters without the end of a sentence, before a line that goes on in
#: small letters, after comment marks if any, or within a licence's name.
WRAPPED = (r"(?m)^([^\n]{39,99}[^\s.!?])[^\S\n]*\n"
           r"(?=[^\p{L}\p{N}\n]*(?:\p{Ll}|General Public|Public License|Free Software|Software Foundation))")


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): the nonblank lines of each text, numbered from 0; wrapped lines count as one."""
    lines = F.split(F.regexp_replace("text", WRAPPED, "$1 "), "\n")
    return (docs.select(F.col("doc_id").cast("long"), F.posexplode(lines).alias("paragraph", "text"))
                .where(r"text rlike '\\S'"))


def notice_terms(spark: SparkSession) -> DataFrame:
    """(family, text, notice): every known notice and its terms."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").withColumn("notice", terms("text"))


class LicenceModel:
    """A fitted vocabulary and regression, and the probability from which a licence is believed."""

    def __init__(self, vocabulary: CountVectorizerModel, regression: LogisticRegressionModel,
                 families: list[str], limit: float):
        self.vocabulary, self.regression, self.families, self.limit = vocabulary, regression, families, limit

    def cues(self) -> list[str]:
        """Terms that speak for a licence; a paragraph without any is unknown."""
        weights = self.regression.coefficientMatrix.toArray()
        other = weights[self.families.index(UNKNOWN)]
        return [word for word, column, base in zip(self.vocabulary.vocabulary, weights.T, other)
                if column.max() > base]

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``terms``) with the likeliest licence family and its probability."""
        scored = self.regression.transform(self.vocabulary.transform(rows))
        chances = F.arrays_zip(vector_to_array("probability").alias("chance"),
                               F.array(*map(F.lit, self.families)).alias("family"))
        best = F.array_max(F.filter(chances, lambda pair: pair["family"] != UNKNOWN))
        return (scored.withColumn("best", best)
                      .select(*rows.columns, F.col("best.family").alias("family"),
                              F.col("best.chance").alias("probability")))


def learn_licences(docs: DataFrame) -> LicenceModel:
    """Fit the classifier to the known notices and to every ordinary paragraph of ``docs``.

    Only terms of notices matter to it, so paragraphs that hold the same ones count as one row
    with their number as its weight. Paragraphs are ordinary unless they hold most of a known
    notice. The probability limit is the one that all but ``FALSE_SHARE`` of them stay under, to
    four decimals. Runs Spark jobs immediately.
    """
    notices = notice_terms(docs.sparkSession)
    held = [row.notice for row in notices.collect()]
    known = F.array(*[F.array(*map(F.lit, notice)) for notice in held])
    telling = F.array(*map(F.lit, sorted({term for notice in held for term in notice})))
    # Stored before the filter, which would else find a paragraph's terms again for every notice.
    counted = materialize(
        paragraphs(docs).select(F.array_sort(F.array_intersect(terms("text"), telling)).alias("terms"))
        .groupBy("terms").agg(F.count(F.lit(1)).alias("paragraphs")))
    ordinary = counted.where(~F.exists(known, lambda notice: F.size(F.array_intersect(notice, "terms"))
                                       >= CONFIRMED * F.size(notice)))
    total = ordinary.agg(F.sum("paragraphs")).first()[0] or 1
    half = F.ceil(F.size("notice") / 2)
    parts = notices.select("family", F.explode(F.array(
        "notice", F.slice("notice", F.lit(1), half), F.slice("notice", half, half))).alias("terms"))
    families = sorted([*NOTICES, UNKNOWN])
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    weight = F.col("paragraphs") * min(1.0, ORDINARY_WEIGHT / total)
    rows = (parts.withColumn("weight", F.lit(20.0))
            .unionByName(ordinary.select(F.lit(UNKNOWN).alias("family"), "terms", weight.alias("weight")))
            .unionByName(parts.limit(1).select(F.lit(UNKNOWN).alias("family"), F.array(F.lit("")).alias("terms"),
                                               F.lit(1.0).alias("weight")))
            .withColumn("label", number.cast("double")))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=1 << 16).fit(
        parts.select("terms"))
    regression = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=1.0, maxIter=30,
                                    weightCol="weight").fit(vocabulary.transform(rows))
    model = LicenceModel(vocabulary, regression, families, 0.5)
    # Rounded up, so that few distinct values are counted however large the corpus is.
    rounded = model.classify(ordinary).select(F.ceil(F.col("probability") * 10_000).alias("chance"), "paragraphs")
    high = rounded.agg(F.percentile("chance", F.lit(1 - FALSE_SHARE), F.col("paragraphs"))).first()[0]
    model.limit = max(0.5, (high or 0) / 10_000)
    return model


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, likeness, confirmed) of each licence paragraph.

    ``docs`` has doc_id and text; other columns are ignored. ``likeness`` is the largest share of
    a known notice of the family that the paragraph holds, and ``confirmed`` tells whether it
    suffices. A paragraph under the model's limit is unknown and has no row; nor have null texts.
    """
    cues = F.array(*map(F.lit, model.cues()))
    found = (paragraphs(docs).withColumn("terms", terms("text")).where(F.arrays_overlap("terms", cues))
                             .select("doc_id", "paragraph", "terms"))
    likely = model.classify(found).where(F.col("probability") >= model.limit)
    known = F.lit(None).cast("double")
    for family in NOTICES:
        shares = []
        for row in notice_terms(docs.sparkSession).where(F.col("family") == family).collect():
            share = F.size(F.array_intersect(F.array(*map(F.lit, row.notice)), F.col("terms"))) / len(row.notice)
            names = [name for name in NAMES[family] if name in row.notice]
            named = F.arrays_overlap("terms", F.array(*map(F.lit, names))) if names else F.lit(True)
            shares.append(F.when(named, share).otherwise(0.0))
        known = F.when(F.col("family") == family, F.array_max(F.array(*shares))).otherwise(known)
    return (likely.withColumn("likeness", known)
                  .select("doc_id", "paragraph", "family", "probability", "likeness",
                          (F.col("likeness") >= CONFIRMED).alias("confirmed")))
