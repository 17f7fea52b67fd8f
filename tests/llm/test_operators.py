"""Each operator against a plain version, an exact round trip or held-out accuracy, on odd rows and small tables."""

import base64
import hashlib
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import (components, curve_packing, fingerprints, jaccard_join, language, licenses, lines, mixing, packing,
                           quality, tokens, warc)
from churnwise.llm.queries import piece_vocabulary, word_vocabulary
from churnwise.session import new_work_dir
from tests.llm import reference

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


@pytest.fixture(scope="module", params=["odd rows", "sf0.001", "empty"])
def docs(request, spark, sf_small):
    if request.param == "sf0.001":
        return spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = reference.odd_documents(spark)
    return odd.limit(0) if request.param == "empty" else odd


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_vocabulary())


def test_token_ids_equal_the_library(library, spark, sf_small):
    fast = tokens.WordTokenizer(word_vocabulary())
    texts = [t for t in reference.ODD_TEXTS if t] + ["It's DON'T we'll 12.5% a_b __", "é café", "\x1cx y\x1dz", "x²½ ١٢", "a\x00b"]
    texts += [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect() if r.text]
    for text in texts:
        assert np.frombuffer(fast.encode(text), fast.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_best_fit_rows_hold_every_token_once(docs, library):
    want = {(d, k): i for d, text in reference.texts_of(docs).items()
            for k, i in enumerate([*library.encode(text or "", add_special_tokens=False).ids, 49407])}
    got = {}
    for row in packing.pack_best_fit(docs, word_vocabulary(), row_length=256, window_tokens=20_000).collect():
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(places) == 256 and row.cu_seqlens[-1] == row.n_tokens
        for doc, start, (a, b) in zip(row.doc_ids, row.doc_starts, itertools.pairwise(row.cu_seqlens)):
            assert places[a:b].tolist() == list(range(b - a))
            got |= {(doc, start + k): int(i) for k, i in enumerate(ids[a:b])}
    assert got == want


def test_best_fit_takes_the_tightest_row():
    assert [sorted(r) for r in packing.best_fit_decreasing([6, 5, 4, 3, 2], 10)] == [[0, 2], [1, 3, 4]]
    random = np.random.default_rng(1).integers(1, 101, 500).tolist()
    rows = packing.best_fit_decreasing(random, 100)
    assert sorted(k for r in rows for k in r) == list(range(500)) and all(sum(random[k] for k in r) <= 100 for r in rows)


def test_curve_pieces_tile_documents_and_sequences(docs, library):
    want = {(d, k): i for d, text in reference.texts_of(docs).items()
            for k, i in enumerate([*library.encode(text or "", add_special_tokens=False).ids, 1])}
    pieces = curve_packing.pack_along_curve(docs, word_vocabulary(), length=128).collect()
    got = [((p.doc_id, p.start + k), int(i)) for p in pieces for k, i in enumerate(np.frombuffer(p.ids, "<u4"))]
    assert len(got) == len(want) and dict(got) == want
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        at = 0
        for piece in own:
            assert piece.offset == at
            at += piece.length
        assert at <= 128 and at & (at - 1) == 0


def test_hilbert_neighbours_touch():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = curve_packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_quality_counts(docs):
    texts = reference.texts_of(docs)
    rows = quality.score_documents(docs, [0.0] * quality.BUCKETS).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        d: reference.quality_counts(t) for d, t in texts.items()}
    assert all(r.kept == (not r.base_failed) for r in rows)


def test_quality_keeps_good_documents(spark, sf_medium):
    docs, labels = (spark.read.parquet(f"{sf_medium}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 2 == 0
    ratios = quality.log_ratios(docs, quality.trusted_ids(labels.where(~held_out)))
    scored = quality.score_documents(docs, ratios).where(~F.col("base_failed")).join(labels.where(held_out), "doc_id")
    kept = dict(scored.groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect())
    assert kept[1] > 0.95 and kept[0] < 0.1


@pytest.mark.parametrize("task_shingles", [2_000_000, 500])
def test_shingle_groups(docs, task_shingles):
    found = jaccard_join.near_groups(docs, 4, 85, task_shingles=task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == reference.shingle_groups(reference.texts_of(docs), 4, 85)


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (9, 1), (20, 21), (22, 20), (7, 7), (None, 3)], "a long, b long")
    assert dict(components.connected_components(links).collect()) == {1: 1, 3: 1, 4: 1, 5: 1, 9: 1, 20: 20, 21: 20, 22: 20}


def test_language_accuracy_and_odd_texts(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    model = language.LanguageModel.fit(docs.where(~held_out), language.read_pieces(piece_vocabulary()), 50)
    found = language.identify_languages(docs.where(held_out), model, keep=["lang"]).where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = {r.text: r for r in language.identify_languages(reference.odd_documents(spark), model, keep=["text"]).collect()}
    assert odd[None].lang_pred == odd["   \n\t "].lang_pred == "und" and odd[reference.SENTENCE].lang_pred == "en"


def test_forward_sums_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "aba"]
    table = np.array([0.3, 0.2, 0.25, 0.15, 0.1, 0, 0])[:, None]

    def brute(word):
        return 1 if not word else sum(table[k, 0] * brute(word[len(p):]) for k, p in enumerate(pieces) if word.startswith(p))

    words = ["a", "ab", "abab", "babaab"]
    for word in words:
        found = language.Segmenter(pieces).pieces_at(language.word_matrix([word]))
        assert language.forward(found, table)[0, -1, 0] == pytest.approx(brute(word))


def test_long_words_are_summed_whole():
    pieces = ["a", "ab", "b", "ba", "aba", "abababababababab"]
    table = np.array([[0.3, 0.2, 0.2, 0.15, 0.1, 0.05, 0, 0], [0.1, 0.1, 0.2, 0.3, 0.2, 0.1, 0, 0]]).T.copy()
    segmenter = language.Segmenter(pieces)
    for length in (1, 16, 17, 40, 150):
        found = segmenter.pieces_at(language.word_matrix([("ab" * length)[:length]]))
        want = np.log(language.forward(found, table)[:, -1])
        assert language.log_probabilities(found, table) == pytest.approx(want)
    found = segmenter.pieces_at(language.word_matrix(["ab" * 20_000]))
    assert np.isfinite(language.log_probabilities(found, table)).all()


def test_languages_keep_columns_of_any_name(spark):
    model = language.LanguageModel(["a"], ["xx"], np.array([[1.0], [0.0], [0.001]]))
    docs = spark.createDataFrame([(1, "a", "mine")], "doc_id long, text string, score string")
    found = language.identify_languages(docs, model, docs.columns, ("_language", "_certainty")).first()
    assert tuple(found) == (1, "a", "mine", "xx", 1.0)


def test_repeated_lines_leave_one_occurrence(docs):
    left = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    seen = set()
    for doc, text in sorted(reference.texts_of(docs).items()):
        for k, line in enumerate((text or "").split("\n")):
            key = " ".join("".join(c if c.isalnum() else " " for c in line.lower()).split())
            if len(key.split()) < 5:
                assert k not in left[doc].removed_lines
            elif key in seen:
                assert k in left[doc].removed_lines
            seen.add(key)
        if not left[doc].removed_lines:
            assert left[doc].text == text


def test_nearly_equal_lines_are_linked(spark):
    words = [f"word{k}" for k in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:200] + ["changed"] + words[201:])), (3, " ".join(reversed(words[:90])))]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line_no) for r in found] == [(2, 0)]


def test_every_word_of_a_long_line_votes(spark):
    rows = []
    for k in range(6):
        words = [f"word{k}x{i}" for i in range(3000)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:3] + ["added"] + words[3:]))]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [1, 3, 5, 7, 9, 11]


def test_rows_of_one_document_do_not_repeat_each_other(spark):
    line = "five words stand right here"
    rows = spark.createDataFrame([(1, line), (1, line), (2, line.upper() + "!"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in lines.drop_repeated_lines(rows).where("text is not null").collect()) == [
        (1, line), (1, line), (2, "")]


def test_long_lines_have_the_simhash_of_short_ones(spark, monkeypatch):
    rows = [(k, [f"w{k}x{i % 37}" for i in range(20 + 9 * k)]) for k in range(9)]
    table = spark.createDataFrame(rows, "line_key long, words array<string>")
    whole = {r.line_key: r.blocks for r in lines.simhashes(table).collect()}
    monkeypatch.setattr(lines, "MOST_COUNTED", 15)
    assert {r.line_key: r.blocks for r in lines.simhashes(table).collect()} == whole


def test_lines_with_a_fifth_of_the_words_changed_are_linked(spark):
    random = np.random.default_rng(5)
    rows = []
    for k in range(300):
        size = int(random.integers(5, 60))
        words = [f"w{x}" for x in random.integers(0, 5000, size)]
        changed = list(words)
        for at in random.choice(size, size // 5, replace=False):
            changed[at] = f"new{k}x{at}"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    found = {r.doc_id for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= set(range(1, 600, 2)) and len(found) >= 297


def test_lines_with_a_third_of_the_words_changed_stay(spark):
    hashes = [[int(h) for h in own] for own in np.random.default_rng(2).integers(-1 << 62, 1 << 62, (4000, 13))]
    rows = spark.createDataFrame([(h[:10], h[:7] + h[10:]) for h in hashes], "a array<long>, b array<long>")
    assert rows.where(lines.similar(lines.letters(F.col("a")), lines.letters(F.col("b")), 80)).count() <= 2


def test_all_groups_of_a_block_are_compared(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_LINES", 3)
    texts = ["abcdefghij", "klmnopqrst", "klmnopqrsX", "0123456789", "012345678X", "uvwxyzABCD"]
    rows = [(k, line, 0, [7]) for k, line in enumerate(texts)]
    table = spark.createDataFrame(rows, "line_key long, line string, sketch long, keys array<long>")
    assert {(r.a, r.b) for r in lines.similar_lines(table, 80).collect()} == {(1, 2), (3, 4)}


def test_fingerprints(docs):
    texts = reference.texts_of(docs)
    ids = sorted(texts)
    follower = dict(zip(ids, ids[1:] + ids[:1]))
    by_text = {}
    rows = fingerprints.fingerprint_documents(docs).withColumn(
        "near", fingerprints.likeness(F.col("signature"), F.col("edited_signature"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, other = texts[r.doc_id] or "", texts[follower[r.doc_id]] or ""
        half = len(text) // 2
        assert r.edited == text[:len(text) - half] + other[:half] and 0 <= r.near <= 1
        assert by_text.setdefault(text, r.signature) == r.signature


def test_fingerprints_see_order_and_repeats(spark):
    words = [f"w{k}" for k in range(300)]
    rows = [(0, " ".join(words)), (1, " ".join(words[150:] + words[:150])), (2, " ".join(words + words)), (3, " ".join(words[:-3]))]
    df = fingerprints.with_signature(spark.createDataFrame(rows, "doc_id long, text string"), "text", "s")
    s = {r.doc_id: np.array(r.s) for r in df.collect()}
    agree = {k: (s[0] == s[k]).mean() for k in (1, 2, 3)}
    assert agree[3] > 0.9 > agree[1] > agree[2]


def test_license_places(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for doc, text in reference.texts_of(docs).items():
        r = found[doc]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == reference.phrase_places(text, licenses.PHRASES)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notice_with_changed_words(spark):
    notice = dict(licenses.NOTICES)["bsd"].replace("source and", "source code and")
    found = licenses.scan_licenses(spark.createDataFrame([(1, f"Hello. {notice}!"), (2, notice[:40])], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "bsd", 2: ""}


def test_repeated_fragments_are_no_notice(spark):
    texts = ["free of charge " * 25, "cc by nc " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == ["", "cc-by"]


def test_archive_round_trip(spark):
    pages = [(3, "http://a/1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://a/\r\n2", None), (9, "http://b", ""), (4, "u", "<b>" * 9999)]
    path = new_work_dir(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for page, _, html in pages:
        r, payload = got[page], (html or "").encode()
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and body == (b"" if r.refers_to else payload) + b"\r\n\r\n"
    assert {p: r.refers_to for p, r in got.items()} == {1: None, 3: 1, 2: None, 9: 2, 4: None}


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    assert sorted(rows.doc_id) == sorted(reference.texts_of(docs))
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.max()) <= max(2 * mixing.BLOCK_WORDS, 0.05 * own.target.max())


def test_slots_permute_blocks(spark):
    df = spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000).cast("bigint"), F.lit("a")).alias("b"))
    found = [r.b for r in df.collect()]
    assert sorted(found) == list(range(1000)) and found != sorted(found)
