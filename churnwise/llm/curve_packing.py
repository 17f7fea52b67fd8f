"""Pack neighbouring documents together, in the order of a space-filling curve.

A document's hashed token vector is projected to three dimensions, and its cell
there gets a key along a Hilbert curve, on which near keys mean near cells.
Spark sorts the documents by that key in ranges, and each range is filled into
sequences one document after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tokens import WordTokenizer
from churnwise.session import new_work_dir

DIMENSIONS, BITS = 3, 16
PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
                  offset bigint, ids binary"""


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (unsigned coordinates below 2**bits)."""
    x = [cells[:, k].astype(np.uint64) for k in range(cells.shape[1])]
    one = np.uint64(1)
    # From the coarsest bit down, undo the turn and mirror that the curve makes in each cell.
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for k, axis in enumerate(x):
            mirrored = (axis >> np.uint64(bit)) & one == 1
            swap = np.where(mirrored, np.uint64(0), (x[0] ^ axis) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] = axis ^ swap
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    flips = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint64(bit)) & one == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | (((axis ^ flips) >> np.uint64(bit)) & one)
    return key.astype(np.int64)


def projection(vocabulary: int, seed: int = 17) -> np.ndarray:
    """A fixed random direction for every token id: the hashing and the projection in one table."""
    return np.random.default_rng(seed).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)


def cells_of(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cells of documents from the sums of their tokens' directions; the mean's sign and size choose the cell."""
    mean = sums / np.maximum(lengths, 1)[:, None]
    return np.clip((np.tanh(2 * mean) + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1).astype(np.uint64)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, packed token ``ids`` closed by ``end_id``, and the document's ``curve_key``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        directions = projection(tokenizer.size)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            ids = [tokenizer.encode(text.as_py()) + end for text in batch.column(1)]
            sums = np.empty((len(ids), DIMENSIONS))
            for k, raw in enumerate(ids):
                sums[k] = directions.take(np.frombuffer(raw, tokenizer.dtype), axis=0, mode="wrap").sum(axis=0)
            lengths = np.array([len(raw) // tokenizer.dtype.itemsize for raw in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(hilbert_keys(cells_of(sums, lengths))),
                 pa.array([tokenizer.dtype.itemsize] * len(ids), pa.int32())],
                ["doc_id", "ids", "curve_key", "id_bytes"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        encode, "doc_id bigint, ids binary, curve_key bigint, id_bytes int")


def _fill(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the documents of one range, in order, at every multiple of ``length``."""
    sequence, used = TaskContext.get().partitionId() << 33, 0
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
    last: list[list] = []  # pieces of the sequence that is still open
    for batch in batches:
        rows = []
        for doc, raw, width in zip(*(batch.column(k).to_pylist() for k in range(3))):
            ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
            start = 0
            while start < len(ids):
                piece = ids[start:start + length - used]
                last.append([doc, start, len(piece), len(ids), sequence, used, piece.tobytes()])
                start, used = start + len(piece), used + len(piece)
                if used == length:
                    rows += last
                    last, used, sequence = [], 0, sequence + 1
        if rows:
            yield _piece_batch(rows, names)
    if last:
        yield _piece_batch(_powers_of_two(last, used), names)


def _powers_of_two(pieces: list[list], used: int) -> list[list]:
    """Deal the pieces of an unfilled sequence to sequences whose lengths are powers of two, so none needs padding."""
    out, sequence, room, offset = [], pieces[0][4], 1 << used.bit_length() - 1, 0
    for doc, start, length, total, _, _, ids in pieces:
        while length:
            take = min(length, room - offset)
            out.append([doc, start, take, total, sequence, offset, ids[:4 * take]])
            start, length, ids, offset, used = start + take, length - take, ids[4 * take:], offset + take, used - take
            if offset == room and used:
                sequence, room, offset = sequence + 1, 1 << used.bit_length() - 1, 0
    return out


def _piece_batch(rows: list[list], names: tuple) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], list(names))


def pack_along_curve(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, placed in sequences of ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the single id ``end_id``. Each id lies in exactly one piece;
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers. All
    sequences are full but the last ones of each range, whose lengths are powers
    of two. Equal texts get equal keys and are parted by ``doc_id``, so a large
    group of copies spreads over several ranges.

    The token ids are written once to the shared checkpoint folder: sorting in
    ranges reads its input twice, and lost tasks then need no new tokenizing.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "curve-packing")
    tokenized(docs, tokenizer_path, end_id).write.parquet(path)
    ordered = (spark.read.parquet(path).repartitionByRange("curve_key", "doc_id")
               .sortWithinPartitions("curve_key", "doc_id", F.length("ids")))
    return ordered.select("doc_id", "ids", "id_bytes").mapInArrow(lambda batches: _fill(batches, length), PIECE_SCHEMA)
