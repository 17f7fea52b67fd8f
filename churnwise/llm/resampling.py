"""Drawing the documents whose features are distributed like those of a target.

A feature is a run of up to ``longest`` words, hashed to one of a fixed number of
buckets. What a bucket gains is the log ratio of its share in the target to its
share in the corpus; a document's weight is the sum over its features. Gumbel
noise on the weights makes the highest scores a random draw without replacement,
with chances that follow the ratios.

Words never span lines, and corpora repeat their lines. So the corpus is first
reduced to its distinct lines: a line's features are hashed once and multiplied by
its occurrences, and only the runs that cross a line's end are counted from the
documents themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.slices import by_text_size
from churnwise.operators.ranking import with_place
from churnwise.session import checkpoint_dir

BUCKETS = 10_000
SLICE_BYTES = 4 << 20
# Words are runs of ASCII letters and digits and of everything beyond ASCII. Line feeds stay, to part the lines.
_FOLDED = bytes(b if b >= 0x80 or b == 0x0A or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def folded_lines(text: bytes | None) -> list[bytes]:
    """The lines of a text in lower case, with one space for each separator."""
    return (text or b"").translate(_FOLDED).split(b"\n")


def run_hashes(words: list[bytes], longest: int) -> list[int]:
    """CRC-32 of each run of 1 to ``longest`` words joined by spaces."""
    hashes = list(map(crc32, words))
    found = list(hashes)
    spaced = [b" " + w for w in words] if longest > 1 else []
    for n in range(1, longest):
        hashes = list(map(crc32, spaced[n:], hashes))
        found += hashes
    return found


def crossing_hashes(lines: Iterable[list[bytes]], longest: int) -> list[int]:
    """CRC-32 of each run of up to ``longest`` words that begins in one line and ends in a later one."""
    found: list[int] = []
    before: list[bytes] = []
    for words in lines:
        for at in range(len(before)):
            h = crc32(b" ".join(before[at:]))
            for word in words[:longest - len(before) + at]:
                h = crc32(b" " + word, h)
                found.append(h)
        before = (before + words)[1 - longest:]
    return found


def _bucket_sums(rows: DataFrame, hash_rows, buckets: int) -> DataFrame:
    """Sum up ``bucket`` and ``n`` in each task, then over all. ``hash_rows`` gives a slice's hashes and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for part in by_text_size(batches, "text", SLICE_BYTES):
            hashes, times = hash_rows(part)
            sums += np.bincount(np.array(hashes, np.int64) % buckets, times, buckets).astype(np.int64)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    return rows.mapInArrow(count, "bucket bigint, n bigint")


def count_features(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``docs`` fall in each bucket."""

    def of_lines(part: pa.RecordBatch) -> tuple[list[int], np.ndarray]:
        hashes, sizes = [], []
        for line in part.column("text"):
            own = run_hashes(folded_lines(line.as_py())[0].split(), longest)
            hashes += own
            sizes.append(len(own))
        return hashes, np.repeat(part.column("times").to_numpy(), sizes)

    def across_lines(part: pa.RecordBatch) -> tuple[list[int], None]:
        return [h for text in part.column("text")
                for h in crossing_hashes(map(bytes.split, folded_lines(text.as_py())), longest)], None

    texts = docs.where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    sums = _bucket_sums(lines.select(F.col("text").cast("binary"), "times"), of_lines, buckets)
    if longest > 1:
        sums = sums.unionByName(_bucket_sums(texts.select(F.col("text").cast("binary")), across_lines, buckets))
    found = np.zeros(buckets, np.int64)
    for bucket, n in sums.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """1000 times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return [math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
            for s, t in zip(corpus.tolist(), target.tolist())]


def weigh(docs: DataFrame, gains: list[int], longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of each document."""
    buckets = len(gains)

    def weigh_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_text_size(batches, "text", SLICE_BYTES):
            known: dict[bytes, tuple[int, int, int]] = {}
            rows = []
            for text in part.column("text"):
                lines = folded_lines(text.as_py())
                n_words = n_features = weight = 0
                for line in lines:
                    found = known.get(line)
                    if found is None:
                        words = line.split()
                        hashes = run_hashes(words, longest)
                        found = known[line] = len(words), len(hashes), sum([gains[h % buckets] for h in hashes])
                    n_words += found[0]
                    n_features += found[1]
                    weight += found[2]
                if longest > 1:
                    hashes = crossing_hashes(map(bytes.split, lines), longest)
                    n_features += len(hashes)
                    weight += sum([gains[h % buckets] for h in hashes])
                rows.append((n_words, n_features, weight))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh_texts, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that their features are distributed like those of ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns
    are ignored. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for each row: 1, 2, 3, ... from the highest score, null for what isn't
    drawn. Of equal scores the smaller ``doc_id`` comes first. Null and empty texts
    have no features and weight 0. Only documents of ``least_words`` or more are
    counted and drawn. Rows without a ``doc_id`` have no score and are never drawn;
    repeated rows count, and may be drawn, one by one. The noise is a hash of
    ``seed`` and ``doc_id``, so a repeated draw is the same.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(count_features(docs, longest, buckets), count_features(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = (weigh(docs, gains, longest)
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
              .withColumn("open", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()).checkpoint())
    n_drawn = percent * scored.where("open").count() // 100
    placed = with_place(scored, F.desc("open"), F.desc("score"), "doc_id")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank"))
