"""Pack token ids of documents into fixed-length rows by best-fit decreasing.

Each task tokenizes its share of the documents and packs it window by window,
so nothing is shuffled and memory is bounded by ``window_tokens``. Documents
longer than a row are cut into full rows and a rest; the rests are placed
largest first, each into the open row with the least room that still holds it.
A segment tree over the free capacities finds that row in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tokens import WordTokenizer

MATRIX_SCHEMA = """input_ids binary, position_ids binary, cu_seqlens array<int>, n_tokens int,
                   doc_ids array<bigint>, doc_starts array<bigint>"""


class CapacityTree:
    """Counts of open rows by free capacity, with the smallest sufficient capacity found top-down."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += change
            node >>= 1

    def smallest_from(self, need: int) -> int:
        """The smallest capacity of at least ``need`` with an open row, or -1."""
        node = self.leaves + need
        if self.count[node]:
            return need
        while node > 1:
            if not node & 1 and self.count[node + 1]:  # the right sibling holds larger capacities
                node += 1
                while node < self.leaves:
                    node *= 2
                    if not self.count[node]:
                        node += 1
                return node - self.leaves
            node >>= 1
        return -1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of indexes into ``lengths``, each row's lengths summing to at most ``capacity``."""
    tree = CapacityTree(capacity)
    rows: list[list[int]] = []
    open_rows: dict[int, list[int]] = {}
    for k in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.smallest_from(lengths[k])
        if room < 0:
            row, room = len(rows), capacity
            rows.append([k])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
            rows[row].append(k)
        left = room - lengths[k]
        if left:
            open_rows.setdefault(left, []).append(row)
            tree.add(left, 1)
    return rows


def _pack_window(docs: list[tuple[int, np.ndarray]], row_length: int, pad_id: int) -> pa.RecordBatch:
    pieces = [(doc, start, ids[start:start + row_length])
              for doc, ids in docs for start in range(0, len(ids), row_length)]
    rows = best_fit_decreasing([len(p[2]) for p in pieces], row_length)
    steps = np.arange(row_length, dtype=np.uint16 if row_length <= 1 << 16 else np.uint32)
    out = {name: [] for name in ("input_ids", "position_ids", "cu_seqlens", "n_tokens", "doc_ids", "doc_starts")}
    for row in rows:
        members = [pieces[k] for k in row]
        lengths = [len(m[2]) for m in members]
        used = sum(lengths)
        padding = np.full(row_length - used, pad_id, members[0][2].dtype)
        out["input_ids"].append(np.concatenate([m[2] for m in members] + [padding]).tobytes())
        out["position_ids"].append(np.concatenate([steps[:n] for n in lengths] + [steps[:len(padding)]]).tobytes())
        out["cu_seqlens"].append([0, *np.cumsum(lengths).tolist()])
        out["n_tokens"].append(used)
        out["doc_ids"].append([m[0] for m in members])
        out["doc_starts"].append([m[1] for m in members])
    types = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))


def pack_best_fit(docs: DataFrame, tokenizer_path: str, row_length: int = 2048, end_id: int = 49407,
                  pad_id: int = 0, window_tokens: int = 4_000_000) -> DataFrame:
    """One row per packed sequence of ``row_length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    document ends with ``end_id``, so a null or empty text is that one id and a
    repeated row is packed again. Nothing is cut off: ids from ``doc_starts[i]``
    of document ``doc_ids[i]`` stand between ``cu_seqlens[i]`` and
    ``cu_seqlens[i + 1]``. ``input_ids`` holds little-endian unsigned integers of
    the tokenizer's width; ``position_ids`` (16 bits up to 65,536 a row) start
    again at 0 with each piece and with the padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        window, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(tokenizer.encode(text.as_py()) + end, tokenizer.dtype)
                window.append((doc, ids))
                size += len(ids)
                if size >= window_tokens:
                    yield _pack_window(window, row_length, pad_id)
                    window, size = [], 0
        if window:
            yield _pack_window(window, row_length, pad_id)

    packed = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(pack, MATRIX_SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
