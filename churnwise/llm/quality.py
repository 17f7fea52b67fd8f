"""Keep documents that look more like trusted text than like the raw corpus.

Two multinomials over hashed word n-grams are counted, one from trusted
documents and one from all of them. A document's score is the mean log ratio of
the two over its n-grams, and one fixed threshold decides on every document.
Simple counts of symbols, repeated lines and repeated passages come along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.expressions import let, rolling_hashes, split_words

BUCKETS = 1 << 14
WINDOW = 8


def ngram_buckets(words: Column) -> Column:
    """Buckets of the text's words and of its pairs of neighbouring words."""
    return F.transform(F.concat(words, rolling_hashes(words, 2)), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def word_hashes(text: Column) -> Column:
    return F.transform(split_words(text), lambda w: F.xxhash64(w))


def trusted_ids(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Ids of at most ``most`` documents labelled good and not toxic, in a fixed pseudorandom order.

    The bound makes the sample small enough to send to every task.
    """
    return (labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def log_ratios(docs: DataFrame, trusted: DataFrame, prior: float = 5.0) -> list[float]:
    """Log ratio of trusted to raw frequency for each of the :data:`BUCKETS`; all 0 without trusted text.

    ``trusted`` must be bounded, as :func:`trusted_ids` is. All documents count in the raw frequencies. The trusted
    counts start from the raw distribution with ``prior`` n-grams a bucket, so that little trusted text says little.
    """
    marked = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), word_hashes(F.col("text")).alias("words"))
              .select("trusted", F.explode(ngram_buckets(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("good")))
    import numpy as np

    raw, good = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, n_raw, n_good in counts.collect():  # one row for each bucket at most
        raw[bucket] += n_raw
        good[bucket] += n_good
    raw /= raw.sum()
    good += prior * BUCKETS * raw
    return np.log(good / good.sum() / raw).tolist()


def repeated_words(hashes: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the text."""

    def covered(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            return F.sort_array(F.transform(F.filter(pairs, lambda p, k: (
                ((k > 0) & (pairs[F.greatest(k - 1, F.lit(0))].h == p.h))
                | ((k < F.size(pairs) - 1) & (pairs[F.least(k + 1, F.size(pairs) - 1)].h == p.h)))), lambda p: p.i))

        empty = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(let(in_order, starts), empty, lambda seen, at: F.struct(
            (seen.words + at + WINDOW - F.greatest(at, seen.end)).alias("words"), (at + WINDOW).alias("end")),
            lambda seen: seen.words)

    return let(rolling_hashes(hashes, WINDOW), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)))


def score_documents(docs: DataFrame, ratios: list[float], threshold: float = -0.08) -> DataFrame:
    """Counts, score and verdict for each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no words and fails the base rules: fewer than 20 words, or
    more than 30 % of the words in repeated passages. ``score`` is the mean log
    ratio over the n-grams, 0 without any; documents that pass the base rules
    are kept if it is ``threshold`` or more.
    """
    text = F.coalesce("text", F.lit(""))
    model = F.from_json(F.lit(str([round(r, 6) for r in ratios])), "array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", text.alias("text"), split_words(F.col("text")).alias("words")).select(
        "doc_id", F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    scored = counted.select(
        "doc_id", F.size("hashes").cast("bigint").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        repeated_words(F.col("hashes")).cast("bigint").alias("n_repeat_words"),
        F.aggregate(ngram_buckets(F.col("hashes")), F.lit(0.0), lambda total, b: total + model[b]).alias("total"))
    grams = 2 * F.col("n_words") - 1
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    score = F.when(F.col("n_words") > 0, F.col("total") / grams).otherwise(0.0)
    return (scored.withColumn("score", score).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("total"))
