"""Importance resampling against a plain version that counts the runs of whole texts."""

import hashlib
import math
import re
from zlib import crc32

import pytest

from churnwise.llm import resampling
from tests.llm import reference


def features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(" ".join(words[k:k + n]).encode()) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def drawn(rows, target, percent, longest, buckets):
    own = [(doc, *features(text, longest)) for doc, text in rows]
    counts = [[0] * buckets, [0] * buckets]
    for side, found in ((0, [f for _, _, f in own]), (1, [features(t, longest)[1] for t in target])):
        for h in (h for f in found for h in f):
            counts[side][h % buckets] += 1
    (s, t), (all_s, all_t) = counts, map(sum, counts)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    out = {}
    for doc, n_words, found in own:
        weight = sum(gains[h % buckets] for h in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    order = sorted((d for d in out if out[d][4] >= 20), key=lambda d: (-out[d][2], d))
    for rank, doc in enumerate(order[:percent * len(order) // 100], 1):
        out[doc][3] = rank
    return {doc: tuple(v[:4]) for doc, v in out.items()}


@pytest.mark.parametrize("longest", [1, 2, 4])
@pytest.mark.parametrize("source", ["odd rows", "sf0.001", "empty"])
def test_draw_equals_the_plain_version(spark, sf_small, source, longest):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet") if source == "sf0.001" else reference.odd_documents(spark)
    docs = docs.limit(0) if source == "empty" else docs
    target = spark.createDataFrame([(reference.SENTENCE,), (None,), ("the fox\nand the\n\ndog",)], "text string")
    found = resampling.resample(docs, target, percent=40, longest=longest, buckets=97).collect()
    want = drawn(reference.texts_of(docs).items(), [r.text for r in target.collect()], 40, longest, 97)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == want


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, reference.SENTENCE * 2), (1, reference.SENTENCE * 2), (1, reference.SENTENCE * 2), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(docs, docs, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 1), (1, 2), (2, 0)]
