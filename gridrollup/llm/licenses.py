"""Licence notices in texts, by a trained sentence classifier; built-in Spark operators only.

A logistic regression over word pairs tells licence families from other text.
It is trained on excerpts of the families' notices and on all ordinary sentences
of the corpus, which also set how sure it must be.  A prediction counts as
confirmed when the sentence also shares enough word pairs with a notice of
that family.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrollup.llm.common import staged
from gridrollup.operators.stages import fence

UNKNOWN = "unknown"
# Opening or short notices of each licence family, as projects state them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files.",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved.", "No part of this publication may be reproduced without prior written permission."],
}
# What all ordinary sentences weigh together in training; an excerpt weighs 1.
ORDINARY_WEIGHT = 3500.0


def sentences(text: Column) -> Column:
    """Sentences of a text: its lines, cut after full stops and the like."""
    return F.filter(F.split(text, r"\n|(?<=[.!?])[ \t]+"), lambda s: s != "")


def word_pairs(sentence: Column) -> Column:
    """Distinct pairs of neighbouring words, in lower case without punctuation."""
    words = F.array_remove(F.split(F.lower(sentence), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 1, F.lit(1))), lambda i: F.concat_ws(" ", F.get(w, i - 1), F.get(w, i))))[0])


def _similarity(known: Column, n_pairs: Column, notices: list[list[str]]) -> Column:
    """Largest Dice similarity to a notice of a sentence with ``n_pairs`` word pairs, ``known`` those of any notice."""
    return F.greatest(F.lit(0.0), *(
        2 * F.size(F.array_intersect(known, F.array(*map(F.lit, n)))) / (n_pairs + len(n)) for n in notices))


class LicenceClassifier:
    """Fit on the notices and all sentences of ``docs`` (text).

    Sentences with the same word pairs of notices are one weighted example, so
    the model is fitted on a small table however large the corpus is.

    ``false_alarms`` is the share of held-out ordinary sentences that may be
    taken for a licence; it sets the probability a prediction needs.
    """

    def __init__(self, docs: DataFrame, false_alarms: float = 1e-4):
        spark = docs.sparkSession
        self.families = [UNKNOWN, *NOTICES]
        notices = spark.createDataFrame([(family, text) for family, texts in NOTICES.items() for text in texts],
                                        "family string, sentence string").withColumn("pairs", word_pairs(F.col("sentence")))
        self.notices: dict[str, list[list[str]]] = {family: [] for family in NOTICES}
        for row in notices.collect():
            self.notices[row.family].append(row.pairs)
        vocabulary = sorted({p for known in self.notices.values() for pairs in known for p in pairs})
        self.vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
        self.known = vocabulary

        # Excerpts: every run of at least half of a notice's word pairs.
        runs = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.size("pairs")), lambda start: F.transform(
            F.sequence(F.ceil(F.size("pairs") / 2).cast("int"), F.size("pairs")), lambda n: F.slice("pairs", start, n)))))
        excerpts = notices.select("family", runs.alias("pairs")).where(F.size("pairs") > 1).distinct()
        label = reduce(lambda c, i: c.when(F.col("family") == self.families[i], i),
                       range(2, len(self.families)), F.when(F.col("family") == self.families[1], 1))
        every = [pairs for known in self.notices.values() for pairs in known]
        paired = self._with_known_pairs(docs.select(F.explode(sentences(F.col("text"))).alias("sentence")))
        # With so few known pairs no notice can be similar, which spares most sentences the comparison.
        too_few = 4 * F.size("pairs") < F.col("n_pairs") + min(map(len, every))
        plain = (paired.where(F.when(too_few, True).otherwise(_similarity(F.col("pairs"), F.col("n_pairs"), every) < 0.5))
                 .groupBy(F.array_sort("pairs").alias("pairs"), (F.xxhash64("sentence") % 2 == 0).alias("held_out"))
                 .agg(F.count("*").alias("n")))
        plain = staged(plain, "ordinary-sentences")
        learned = plain.where("NOT held_out")
        weight = F.col("n") * ORDINARY_WEIGHT / (learned.agg(F.sum("n")).first()[0] or 1)
        rows = excerpts.select("pairs", label.cast("double").alias("label"), F.lit(1.0).alias("weight")).union(
            learned.select("pairs", F.lit(0.0), weight)).union(
            spark.createDataFrame([([], 0.0, 100.0)], "pairs array<string>, label double, weight double"))
        fit = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-4, maxIter=40)
        self.model: LogisticRegressionModel = fit.fit(staged(self.vectors.transform(rows), "licence-examples"))
        alarm = self._scored(plain.where("held_out")).agg(
            F.percentile("probability", 1 - false_alarms, F.col("n"))).first()[0]
        self.least = max(0.5, alarm or 0.0)

    def _with_known_pairs(self, rows: DataFrame) -> DataFrame:
        """``rows`` (sentence) with the word pairs that notices have too, and the number of all its pairs.

        Both steps are fenced, or a filter on the pairs would compute them again.
        """
        every = fence(rows.withColumn("pairs", word_pairs(F.col("sentence"))))
        return fence(every.withColumn("n_pairs", F.size("pairs")).withColumn(
            "pairs", F.filter("pairs", lambda pair: pair.isin(self.known))))

    def _scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the most likely family and its probability."""
        chances = F.slice(vector_to_array("chances"), 2, len(self.families))
        model = self.model.copy({self.model.probabilityCol: "chances", self.model.rawPredictionCol: "",
                                 self.model.predictionCol: ""})
        best = F.array_max(chances)
        return (model.transform(self.vectors.transform(rows)).withColumn("probability", best)
                .withColumn("family", F.get(F.array(*map(F.lit, self.families[1:])), F.array_position(chances, best).cast("int") - 1))
                .drop("features", "chances"))

    def scan(self, docs: DataFrame, least_similarity: float = 0.5) -> DataFrame:
        """Licence notices in ``docs`` (doc_id, text), one row per sentence that holds one.

        Returns doc_id, sentence_no (from 0), family, probability, similarity
        (to the closest notice of the family) and confirmed.  Sentences of the
        unknown class give no row; neither do null texts.
        """
        split = docs.select("doc_id", F.posexplode(sentences(F.col("text"))).alias("sentence_no", "sentence"))
        # A sentence without any known pair has only the intercept's score: unknown.
        found = fence(self._scored(self._with_known_pairs(split).where(F.size("pairs") > 0))).where(F.col("probability") >= self.least)
        similarity = F.coalesce(*(F.when(F.col("family") == family, _similarity(F.col("pairs"), F.col("n_pairs"), known))
                                  for family, known in self.notices.items()))
        return found.withColumn("similarity", similarity).select(
            "doc_id", "sentence_no", "family", "probability", "similarity",
            (F.col("similarity") >= least_similarity).alias("confirmed"))
