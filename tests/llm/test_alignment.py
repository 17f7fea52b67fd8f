"""Tokenizer alignment against the libraries' own ids and a plain walk over the bytes."""

import hashlib
import os
from collections import Counter

import pytest

from churnwise.llm import alignment
from churnwise.llm.queries import byte_vocabulary, piece_vocabulary
from tests.llm import reference

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

MORE_TEXTS = ["A<|endoftext|>b </s> <s>x", "tab\there  two  spaces ", "▁odd", "ﬁ ligature ½", "a\x00b", "  ", "\n", "ab" * 3000, "🙂🙃 ไทย"]


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(byte_vocabulary())
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=piece_vocabulary())


def groups_of(text, libraries):
    """Lists of first and second ids between the bytes at which tokens of both end."""
    first, second = libraries
    if not text:
        return []
    pieces = alignment.ByteTokenizer(byte_vocabulary()).pieces, alignment.PieceTokenizer(piece_vocabulary()).pieces
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    want = (" " + text).encode()
    if b"".join(pieces[0][i] for i in a) != want or b"".join(pieces[1][i] for i in b) != want:
        return []
    groups, own, ends = [], ([], []), [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = 0 if a and (ends[0] <= ends[1] or not b) else 1
        token = (a, b)[side].pop()
        own[side].append(token)
        ends[side] += len(pieces[side][token])
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_alignment_equals_the_plain_version(spark, sf_small, libraries, monkeypatch, slice_bytes):
    monkeypatch.setattr(alignment, "SLICE_BYTES", slice_bytes)
    texts = reference.ODD_TEXTS + MORE_TEXTS + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, n_a long").repartition(3)
    groups = [groups_of(t, libraries) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for own in links for pair in own)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    found = {r.doc_id: r for r in alignment.align_tokenizers(docs, byte_vocabulary(), piece_vocabulary()).collect()}
    assert len(found) == len(texts)
    for k, (g, own) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert tuple(found[k])[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), own.total(),
            sum(n for p, n in own.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else ""), texts[k]


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a word"), (None, None)], "doc_id long, text string")
    assert alignment.align_tokenizers(docs.limit(0), byte_vocabulary(), piece_vocabulary()).count() == 0
    assert sorted(r.n_a for r in alignment.align_tokenizers(docs, byte_vocabulary(), piece_vocabulary()).collect()) == [0, 2]
