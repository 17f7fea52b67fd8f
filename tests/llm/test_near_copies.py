"""Near copies by HyperMinHash against a comparison of all pairs, and its registers against their theory."""

import numpy as np
import pytest

from churnwise.llm import near_copies
from tests.llm import reference


@pytest.mark.parametrize("source", ["odd rows", "sf0.001", "empty"])
def test_groups_equal_a_comparison_of_all_pairs(spark, sf_small, source):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet") if source == "sf0.001" else reference.odd_documents(spark)
    docs = docs.limit(0) if source == "empty" else docs
    found = near_copies.group_near_copies(docs).collect()
    want = reference.shingle_groups(reference.texts_of(docs), 5, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want and len(found) == len(want)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("cell_shingles", [500_000, 3000])
def test_families_whose_copies_differ_from_each_other(spark, cell_shingles):
    """Copies with changes of their own are alike only through the original, or through a chain, also over several tasks."""
    random = np.random.default_rng(3)
    rows = []
    for family in range(12):
        words = [f"f{family}w{k}" for k in range(int(random.integers(8, 400)))]
        for copy in range(25):
            changed = list(words)
            for at in random.choice(len(words), max(1, len(words) // 90), replace=False):
                changed[at] = f"c{copy}x{at}"
            rows.append((len(rows) * 7 % 300, " ".join(changed if copy else words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.group_near_copies(docs, cell_shingles=cell_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == reference.shingle_groups(dict(rows), 5, 85)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, reference.SENTENCE), (4, reference.SENTENCE), (4, reference.SENTENCE), (2, reference.SENTENCE.upper()), (9, None)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, bool(r.kept)) for r in found) == [
        (0, 0, False), (2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True)]


def test_rows_of_one_id_with_different_texts(spark):
    """Which text counts is open, but every row comes back."""
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join([*words[:k], "new", *words[k:]]) for k in range(0, 40, 4)]
    rows = [(k % 6, text) for k, text in enumerate([*texts, None, "", *texts[3:]])]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == sorted(doc_id for doc_id, _ in rows)


@pytest.mark.parametrize("size", [20, 200, 5000])
def test_registers_estimate_similarity(size):
    random, orders = np.random.default_rng(size), near_copies._search_orders()
    agree, apart = [], []
    for _ in range(200):
        x, y, z = (np.unique(random.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)) for n in (size, size // 10, size // 10))
        a, b = (near_copies.registers(np.unique(np.concatenate([x, o])), orders) for o in (y, z))
        agree.append((a == b).mean())
        apart.append((a == near_copies.registers(np.unique(x ^ np.uint64(0x5DEECE66D1234567)), orders)).mean())
    assert abs(np.mean(agree) - size / (size + 2 * (size // 10))) < 0.02
    chance = near_copies.chance_agreement(np.array([1.1 * size]), np.array([size]))[0]
    assert 0.3 * chance < np.mean(apart) < 3 * chance
