"""Groups of documents whose word shingles overlap, found with signature trees.

The documents' MinHash values first part the table into neighbourhoods that no
link leaves. Within one, the sets are leaves of a tree whose nodes hold the
OR-combined bitmaps and the size range of what is below them. Pairs of nodes are
visited from the root; a pair is passed over as soon as the most that its sets
could have in common is too little, or all of them are in one group already.

Only distinct sets are compared: copies follow their representative. A
neighbourhood too large for one task is dealt to several, again and again in
other divisions, which joins up large groups of near copies; whatever is then
still apart in it is compared in full, part by part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.session import checkpoint_dir, new_work_dir

#: Sets of similarity s share no band with a chance of (1 - s**5)**48: 5e-9 at 0.8 and 6e-13 at 0.85.
BANDS, BAND_VALUES = 48, 5
BITMAP_BITS = 2048
FAN_OUT = 8


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``width`` words; fewer words make one run, none an empty set."""
    if not words:
        return np.zeros(0, np.uint64)
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(h))
    mixed = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ h[k:len(h) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()  # on bytes, both know ASCII alone


def _band_keys(found: np.ndarray, factors: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """A hash of each band of MinHash values; ``found`` is visited in slices to bound memory."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 2048):
        part = found[at:at + 2048]
        np.minimum(least, ((part[None, :] ^ masks[:, None]) * factors[:, None]).min(axis=1), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for values in least.reshape(BANDS, BAND_VALUES).T:
        key = (key ^ values) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, null for empty ones) and the ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        factors, masks = random.integers(0, 1 << 63, (2, BANDS * BAND_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                found = shingles(_words(text.as_py()), width)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(_band_keys(found, factors, masks) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


class Groups:
    """Union-find over positions."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


class Node:
    """A leaf (one set) or the OR-combined bitmap, size range and most hidden tokens of its children."""

    __slots__ = ("bits", "least", "most", "hidden", "members", "children", "joined")

    def __init__(self, bits: int, least: int, most: int, hidden: int, members: list[int], children: list[Node]):
        self.bits, self.least, self.most, self.hidden = bits, least, most, hidden
        self.members, self.children, self.joined = members, children, len(members) == 1


def signature_tree(sets: list[np.ndarray], positions: list[int]) -> Node:
    """A tree over ``sets`` at ``positions``, neighbours in size below one node."""
    nodes = []
    for k in sorted(positions, key=lambda k: len(sets[k])):
        flags = np.zeros(BITMAP_BITS, bool)
        flags[sets[k] % np.uint64(BITMAP_BITS)] = True
        size = len(sets[k])
        # Tokens that share a bit with another of their set are hidden: the bitmap can't count them.
        nodes.append(Node(int.from_bytes(np.packbits(flags).tobytes()), size, size, size - int(flags.sum()), [k], []))
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), FAN_OUT):
            below = nodes[at:at + FAN_OUT]
            bits = 0
            for node in below:
                bits |= node.bits
            above.append(Node(bits, below[0].least, max(n.most for n in below), max(n.hidden for n in below),
                              [m for n in below for m in n.members], below))
        nodes = above
    return nodes[0]


def join_trees(a: Node, b: Node, sets: list[np.ndarray], groups: Groups, percent: int) -> None:
    """Join the groups of all sets of ``a`` and ``b`` with 100 * intersection >= percent * union."""

    def together(node: Node) -> bool:
        if not node.joined:
            root = groups.find(node.members[0])
            node.joined = all(groups.find(m) == root for m in node.members)
        return node.joined

    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if a is b:
            if not together(a):
                pairs += [(x, y) for k, x in enumerate(a.children) for y in a.children[k + 1:]]
                pairs += [(x, x) for x in a.children if x.children]  # visited first: near sizes link most
            continue
        if 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
            continue
        common = min((a.bits & b.bits).bit_count() + min(a.hidden, b.hidden), a.most, b.most)
        if (100 + percent) * common < percent * (a.least + b.least):
            continue
        if together(a) and together(b) and groups.find(a.members[0]) == groups.find(b.members[0]):
            continue
        if not a.children and not b.children:
            x, y = sets[a.members[0]], sets[b.members[0]]
            shared = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * shared >= percent * (len(x) + len(y) - shared):
                groups.join(a.members[0], b.members[0])
        elif len(a.members) >= len(b.members):
            pairs += [(x, b) for x in a.children]
        else:
            pairs += [(a, y) for y in b.children]


def _compare(cells: DataFrame, percent: int) -> DataFrame:
    """Join the sets of each ``near`` neighbourhood within each ``cell``.

    ``cells`` has ``cell``, ``near``, ``doc_id``, ``sides`` and ``shingles``. Returns ``doc_id`` and ``root``, the
    smallest document of its group. With sides, only sets with side 1 are compared with side 2.
    """

    def join(table: pa.Table) -> pa.Table:
        near = table.column("near").to_numpy()
        ids = table.column("doc_id").to_numpy()
        sides = table.column("sides").to_numpy()
        order = np.lexsort((ids, near))
        packed = table.column("shingles").combine_chunks()
        docs, roots = [], []
        for own in np.split(order, np.flatnonzero(np.diff(near[order])) + 1):
            sets = [np.frombuffer(packed[int(k)].as_py(), np.uint64) for k in own]
            groups, side = Groups(len(own)), sides[own]
            if side.any():
                left, right = (np.flatnonzero(side & s).tolist() for s in (1, 2))
                if left and right:
                    join_trees(signature_tree(sets, left), signature_tree(sets, right), sets, groups, percent)
            else:
                tree = signature_tree(sets, list(range(len(own))))
                join_trees(tree, tree, sets, groups, percent)
            docs.append(ids[own])
            roots.append(ids[own][[groups.find(k) for k in range(len(own))]])
        return pa.table({"doc_id": np.concatenate(docs), "root": np.concatenate(roots)})

    return cells.groupBy("cell").applyInArrow(join, "doc_id bigint, root bigint")


def _with_shingles(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The shingles of the ``chosen`` documents, from their whole texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingles(_words(text.as_py()), width).tobytes() for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())],
                                             ["doc_id", "near", "parts", "shingles"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return chosen.join(texts, "doc_id").select("doc_id", "near", "parts", "text").mapInArrow(
        cut, "doc_id bigint, near bigint, parts bigint, shingles binary")


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80, task_shingles: int = 2_000_000,
                divisions: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words stand
    between ASCII white space and A-Z count as a-z. Two documents are linked if
    their sets of ``width``-word shingles have a Jaccard similarity of ``percent``
    or more; a shorter text is one shingle. ``component_id`` is the smallest
    ``doc_id`` that links lead to, a document's own if there are none, as for null
    and empty texts. A task compares sets of about ``task_shingles`` in all.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = new_work_dir(spark, "jaccard-join")
    sketches(docs, width).write.parquet(f"{path}/sketches")
    known = spark.read.parquet(f"{path}/sketches")
    sets = known.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    banded = (known.join(sets.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(banded.join(centres, "band").select("doc_id", "centre").where("doc_id <> centre"))

    members = near.select(F.col("node").alias("doc_id"), F.col("component").alias("near")).join(
        known.select("doc_id", "n_shingles"), "doc_id")
    sizes = members.groupBy("near").agg(F.ceil(F.sum("n_shingles") / task_shingles).alias("parts"))
    _with_shingles(docs, members.join(sizes, "near").select("doc_id", "near", "parts"), width).write.parquet(f"{path}/sets")
    chosen = spark.read.parquet(f"{path}/sets").withColumn("sides", F.lit(0))
    n_shingles = (chosen.agg(F.sum(F.length("shingles"))).first()[0] or 0) // 8
    n_cells = 1 + 8 * n_shingles // task_shingles

    small = chosen.where("parts = 1").withColumn("cell", F.pmod(F.xxhash64("near"), F.lit(n_cells)))
    links = _compare(small, percent)
    large = chosen.where("parts > 1")
    if large.limit(1).count():
        for k in range(divisions):
            part = F.pmod(F.xxhash64("doc_id", F.lit(k)), "parts")
            links = links.unionByName(_compare(large.withColumn("cell", F.xxhash64("near", part)), percent))
        links = links.checkpoint()
        links = links.unionByName(_compare(_still_apart(large, links), percent))
    groups = connected_components(links)
    by_set = (sets.join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    return (known.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _still_apart(large: DataFrame, links: DataFrame) -> DataFrame:
    """Cells that compare what is outside a neighbourhood's largest group with all of the neighbourhood."""
    groups = connected_components(links)
    grouped = large.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "doc_id"))
    main = (grouped.groupBy("near", "group").count().groupBy("near")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups")))
    apart = grouped.join(main.where("groups > 1"), "near").withColumn("outside", F.col("group") != F.col("main"))
    shares = apart.groupBy("near").agg((F.sum(F.col("outside").cast("int")) / F.count("*")).alias("share"))
    apart = apart.join(shares, "near").withColumn("outside_parts", F.ceil(F.col("share") * F.col("parts")))
    number = lambda seed, count: F.pmod(F.xxhash64("doc_id", F.lit(seed)), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    columns = ["near", "doc_id", "shingles"]
    outside = apart.where("outside").select(*columns, F.lit(1).alias("sides"),
                                            number(-1, F.col("outside_parts")).alias("i"), every("parts").alias("j"))
    everyone = apart.select(*columns, F.lit(2).alias("sides"),
                            number(-2, F.col("parts")).alias("j"), every("outside_parts").alias("i"))
    return outside.unionByName(everyone).withColumn("cell", F.xxhash64("near", "i", "j"))
