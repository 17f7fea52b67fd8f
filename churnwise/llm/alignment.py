"""Which tokens of two tokenizers stand for the same text.

Both token sequences of a text cover the same bytes. Where a token of each ends at
the same byte, the text is cut; the tokens between two cuts are a group, and every
token of one side in it is linked with every token of the other. How many
documents hold a linked pair tells how well the two tokens translate each other.

Most groups are one token on each side with the same bytes. A table from each id to
the other vocabulary's id of the same bytes makes their pairs known beforehand, so
they are counted in one vector per task, as long as the vocabulary. Only the pairs
of the other groups are shuffled, summed up per block of documents before.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.slices import by_text_size
from churnwise.llm.tokens import byte_of_symbol
from churnwise.session import new_work_dir

SLICE_BYTES = 1 << 20
BLOCK_SLICES = 8
# How byte-level BPE vocabularies of this kind part a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids by a byte-level BPE file of the ``tokenizers`` library, merged by ``tiktoken``, which is faster.

    Special tokens are never produced; their strings are text like any other.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        special = {t["content"] for t in spec["added_tokens"]}
        symbols = byte_of_symbol()
        vocabulary = spec["model"]["vocab"]
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if token not in special:
                self.pieces[number] = bytes(symbols[c] for c in token)
        ranks = {piece: number for number, piece in enumerate(self.pieces) if piece}
        self._encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """Token ids by a ``sentencepiece`` file, which puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.pieces, self.fallback = [], set()
        for number in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(number)
            if self._model.is_byte(number):
                self.fallback.add(number)
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            else:
                self.pieces.append(piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Both vocabularies, and for each id of the first the second's id of the same bytes, -1 where there is none."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer):
        self.first, self.second = first, second
        self.sizes = [np.fromiter(map(len, t.pieces), np.int64, len(t.pieces)) for t in (first, second)]
        order = sorted(range(len(second.pieces)), key=lambda k: k not in second.fallback)
        by_bytes = {second.pieces[k]: k for k in order}  # a piece goes before the fallback for the same byte
        self.same = np.array([by_bytes.get(p, -1) if p else -1 for p in first.pieces])
        self.width = len(second.pieces)
        # Each id's text in a list of groups, inside a side and at its end.
        ends = (b",", b"|"), (b",", b";")
        self.names = np.array([b"%d%s" % (k, end) for t, own in zip((first, second), ends)
                               for k in range(len(t.pieces)) for end in own], dtype=object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]] | None:
        """Ids of both sides; none if the text is empty or a side doesn't give its bytes back."""
        if not text:
            return None
        both = self.first.encode(text), self.second.encode(text)
        want = b" " + text.encode()
        fits = all(b"".join(map(t.pieces.__getitem__, ids)) == want for t, ids in zip((self.first, self.second), both))
        return both if fits else None

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """For each text: numbers of tokens, groups and links, a digest of the groups, and its distinct linked pairs.

        ``same`` holds first ids linked with their own bytes, ``pairs`` the other pairs as one number each, both with
        how often they are linked in the text.
        """
        found = [self.encode(text) for text in texts]
        a, b = (np.fromiter((i for f in found if f for i in f[k]), np.int64) for k in (0, 1))
        n_a, n_b = (np.array([len(f[k]) if f else 0 for f in found]) for k in (0, 1))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_size, b_size = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        a_until, b_until = np.cumsum(a_size), np.cumsum(b_size)
        doc = np.repeat(np.arange(len(found)), n_a)
        group_doc = doc[a_until - 1]

        twin = (a_size[a_group] == 1) & (b_size[a_group] == 1)
        twin[twin] = b[b_until[a_group[twin]] - 1] == self.same[a[twin]]
        others = np.flatnonzero(~twin)
        repeats = b_size[a_group[others]]
        left = np.repeat(others, repeats)
        within = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        right = b[np.repeat(b_until[a_group[others]] - repeats, repeats) + within]
        known = right == self.same[a[left]]
        same = np.concatenate([np.flatnonzero(twin), left[known]])
        pairs = a[left[~known]] * self.width + right[~known]
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(group_doc, minlength=len(found)),
                "n_links": np.bincount(group_doc, a_size * b_size, len(found)).astype(np.int64),
                "groups_sha256": self._digests(a, b, a_group, b_group, a_until, b_until, n_a + n_b),
                **self._distinct("same", doc[same], a[same], len(found)),
                **self._distinct("pairs", doc[left[~known]], pairs, len(found))}

    def _digests(self, a, b, a_group, b_group, a_until, b_until, sizes) -> list[str]:
        names = np.empty(len(a) + len(b), dtype=object)
        a_at, b_at = np.arange(len(a)), np.arange(len(b))
        b_before = np.concatenate([[0], b_until])[:-1]
        names[a_at + b_before[a_group]] = self.names[2 * a + (a_at + 1 == a_until[a_group])]
        names[b_at + a_until[b_group]] = self.names[2 * (len(self.first.pieces) + b) + (b_at + 1 == b_until[b_group])]
        ends = np.cumsum(sizes)
        return [hashlib.sha256(b"".join(names[end - size:end])[:-1]).hexdigest() if size else ""
                for end, size in zip(ends.tolist(), sizes.tolist())]

    @staticmethod
    def _distinct(name: str, doc: np.ndarray, values: np.ndarray, n_docs: int) -> dict[str, list[bytes]]:
        """The distinct ``values`` of each document and how often each stands there, as packed integers."""
        found, times = np.unique((doc << 40) | values, return_counts=True)
        ends = np.searchsorted(found >> 40, np.arange(1, n_docs))
        values = (found & ((1 << 40) - 1)).astype(np.uint32)
        return {name: [v.tobytes() for v in np.split(values, ends)],
                f"{name}_times": [t.tobytes() for t in np.split(times.astype(np.uint32), ends)]}


ALIGNED = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "same binary, same_times binary, pairs binary, pairs_times binary")


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Tokens, groups and distinct linked pairs of each document; neighbours share a ``block`` of bounded size."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_vocabulary))
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(by_text_size(batches, "text", SLICE_BYTES)):
            found = aligner.align(part.column("text").to_pylist())
            block = np.full(len(part), task + number // BLOCK_SLICES)
            yield pa.RecordBatch.from_arrays([pa.array(block), part.column("doc_id"), *map(pa.array, found.values())],
                                             ["block", "doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _numbers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Packed integers of all rows in one array, and how many each row has."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), np.uint32).astype(np.int64), np.array([len(p) // 4 for p in packed], np.int64)


def _count_same(aligned: DataFrame, n_ids: int) -> np.ndarray:
    """How many documents link each first id with its own bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_ids, np.int64)
        for batch in batches:
            sums += np.bincount(_numbers(batch.column(0))[0], minlength=n_ids)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["id", "n"])

    return _as_vector(aligned.select("same").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")), n_ids)


def _as_vector(rows: DataFrame, size: int) -> np.ndarray:
    """A table of ids of one vocabulary and their numbers as a vector."""
    found = np.zeros(size, np.int64)
    for number, n in rows.collect():
        found[number] = n
    return found


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """``block``, ``pair`` and ``n``: how many documents of all blocks hold each other pair of a block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for own in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(blocks)) + 1):
                if len(own):
                    pairs, n = np.unique(_numbers(batch.column(1).slice(own[0], len(own)))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[own[0]])), pa.array(pairs), pa.array(n)],
                                                     ["block", "pair", "n"])

    parts = aligned.select("block", "pairs").mapInArrow(count, "block bigint, pair bigint, n bigint")
    # A pair has a row or two per block, so no pair's rows outgrow a task.
    return parts.select("block", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("n")).distinct()


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Align a byte-level BPE with a ``sentencepiece`` vocabulary over all ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns for each
    row ``doc_id``, ``n_a`` and ``n_b`` (tokens by the first and second), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is held by as many documents as any pair
    of its first token), ``count_sum`` (documents that hold the pair, over all links)
    and ``groups_sha256``, a digest of the groups' ids. Null and empty texts, and texts
    that a tokenizer doesn't give back byte by byte, have no tokens. Repeated rows
    count as documents of their own.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "alignment")
    align_documents(docs, byte_vocabulary, piece_vocabulary).write.parquet(f"{path}/documents")
    aligned = spark.read.parquet(f"{path}/documents")
    _count_pairs(aligned).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    n_ids, width = len(ByteTokenizer(byte_vocabulary).pieces), len(PieceTokenizer(piece_vocabulary).pieces)
    same = _count_same(aligned, n_ids)
    best = np.maximum(same, _as_vector(pairs.groupBy(F.expr(f"pair div {width}")).agg(F.max("n")), n_ids))
    shared = spark.sparkContext.broadcast((same, best))  # two numbers for each id of a vocabulary

    def score(own: pa.Table, counts: pa.Table) -> pa.Table:
        same, best = shared.value
        order = np.argsort(counts.column("pair").to_numpy())
        known, n = counts.column("pair").to_numpy()[order], counts.column("n").to_numpy()[order]
        n_best, total = np.zeros(len(own)), np.zeros(len(own))
        for name in ("same", "pairs"):
            values, sizes = _numbers(own.column(name))
            times = _numbers(own.column(f"{name}_times"))[0]
            held = same[values] if name == "same" else n[np.searchsorted(known, values)]
            first = values if name == "same" else values // width
            doc = np.repeat(np.arange(len(own)), sizes)
            n_best += np.bincount(doc, times * (held == best[first]), len(own))
            total += np.bincount(doc, times * held, len(own))
        return own.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).append_column(
            "n_best", pa.array(n_best.astype(np.int64))).append_column("count_sum", pa.array(total.astype(np.int64)))

    found = aligned.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
               "n_best bigint, count_sum bigint")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
