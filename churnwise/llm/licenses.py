"""Find license notices by votes along diagonals.

Every rolling word k-gram of every document is looked up in the k-grams of the
notice templates. A hit votes for a diagonal, its place in the document less
its place in the template: the words of a copied notice all vote for the same
one, and a word more or less moves the votes to a neighbouring diagonal. Votes
are summed by diagonal, neighbouring diagonals are merged, and a span counts if
it holds enough of its template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.expressions import rolling_hashes, split_words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short names of licenses; each must stand in the text word for word.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Opening words of notices as their licenses give them; most of a notice is enough.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                "general public license as published by the free software foundation either version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
PHRASE_GRAM, NOTICE_GRAM = 2, 3
NO_PLACE = -1


def notice_words(text: Column) -> Column:
    return split_words(F.lower(text), SEPARATORS)


def template_grams(spark, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``gram``, ``template``, ``place``, ``grams`` (in the template), ``label`` and ``exact`` for all templates."""
    rows = [(k, label, text, gram, exact) for k, (label, text, gram, exact) in enumerate(
        [(a, b, PHRASE_GRAM, True) for a, b in phrases] + [(a, b, NOTICE_GRAM, False) for a, b in notices])]
    if short := [text for _, _, text, gram, _ in rows if len(re.split(SEPARATORS, text)) < gram]:
        raise ValueError(f"templates with too few words: {short}")
    table = spark.createDataFrame(rows, "template int, label string, text string, width int, exact boolean")
    hashes = F.transform(notice_words(F.col("text")), lambda w: F.xxhash64(w))
    grams = F.when(F.col("width") == PHRASE_GRAM, rolling_hashes(F.col("hashes"), PHRASE_GRAM)).otherwise(
        rolling_hashes(F.col("hashes"), NOTICE_GRAM))
    return (table.withColumn("hashes", hashes).withColumn("all", grams)
            .select("template", "label", "exact", F.size("all").alias("grams"), F.posexplode("all").alias("place", "gram")))


def find_spans(docs: DataFrame, templates: DataFrame, shift: int = 3, least_share: float = 0.8) -> DataFrame:
    """One row per verified span, plus one row without a template for each document.

    Columns: ``doc_id``, ``n_words``, ``label``, ``exact``, ``first_word`` and
    ``share`` of the template's k-grams found. Diagonals up to ``shift`` words
    apart are merged for notices; a phrase must be whole on one diagonal.
    """
    hashed = docs.select("doc_id", F.transform(notice_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    grams = hashed.select("doc_id", F.size("hashes").alias("n_words"), F.posexplode(F.concat(
        F.array(F.lit(0).cast("bigint")), rolling_hashes(F.col("hashes"), PHRASE_GRAM),
        rolling_hashes(F.col("hashes"), NOTICE_GRAM))).alias("at", "gram"))
    # The element before the k-grams meets a row of its own, so that documents without a hit stay.
    pairs_end = F.greatest(F.col("n_words") - PHRASE_GRAM + 1, F.lit(0))
    at = F.when(F.col("at") > pairs_end, F.col("at") - pairs_end).otherwise(F.col("at")) - 1
    marker = templates.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("template"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("boolean").alias("exact"), F.lit(0).alias("grams"), F.lit(0).alias("place"),
        F.lit(0).cast("bigint").alias("gram"))
    known = F.broadcast(templates.select(marker.columns).unionByName(marker))  # as long as the list of templates
    hits = grams.join(known, "gram").where("template is null or gram <> 0").withColumn("at", at)
    diagonals = (hits.groupBy("doc_id", "n_words", "template", "label", "exact", "grams",
                              (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first_word")))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > shift)
    spans = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("doc_id", "n_words", "template", "label", "exact", "grams", "span")
             # Verified on the merged span: a phrase that is repeated there is still one place of the template.
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"), F.min("first_word").alias("first_word")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    enough = F.when(F.col("exact"), F.col("votes") == F.col("grams")).otherwise(share >= least_share)
    return (spans.where(F.col("template").isNull() | ((F.col("grams") > 0) & enough))
            .select("doc_id", "n_words", "label", "exact", "first_word",
                    F.when(F.col("template").isNotNull(), share).alias("share")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named or quoted in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null
    text is empty. ``n_base`` counts the places of :data:`PHRASES`, ``first_word``
    and ``last_word`` are where the first and last of them start, ``base_labels``
    and ``labels`` (those of the notices too) are sorted and joined by commas, and
    ``score`` is the largest share of a template found, 0 if there is none.
    """
    spans = find_spans(docs, template_grams(docs.sparkSession))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("bigint").alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
