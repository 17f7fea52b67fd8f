"""Near copies of documents by HyperMinHash.

A document's word shingles are hashed once and dealt to buckets. Of the least hash
in a bucket only its magnitude (the count of leading zeros) and the next bits
behind them (the mantissa) are kept, 16 bits in all. Buckets that got no shingle
copy another one, found in an order of their own that is the same for all documents.

Documents that agree on one band of registers are candidates. Each is first
compared with one leader per band, the member that shares most bands with others:
in a family of copies that is the original, which joins the family up without
comparing all its pairs. What is then still apart around a leader meets in cells of
bounded size, where one task compares it, so that no pair becomes a row. A candidate
must look similar by its registers, corrected for agreement by chance, and is then
confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.jaccard_join import shingles
from churnwise.llm.slices import by_text_size
from churnwise.session import new_work_dir

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Sets of similarity s share no band with a chance of (1 - s**5)**40: 7e-11 at 0.85 and 1.2e-7 at 0.8.
BANDS, BAND_REGISTERS = 40, 5
#: Candidates may look this much less similar than asked for: six standard deviations of 256 registers.
MARGIN = 0.15
SLICE_BYTES = 4 << 20


def _search_orders() -> np.ndarray:
    """For each bucket all buckets, itself first, in the order in which it looks for a filled one."""
    random = np.random.default_rng(23)
    return np.array([[k, *(b for b in random.permutation(BUCKETS) if b != k)] for k in range(BUCKETS)])


def registers(found: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a sorted, non-empty set of 64-bit hashes."""
    starts = np.searchsorted(found, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS))
    filled = np.diff(starts, append=len(found)) > 0
    # The bucket's number shifted out, 53 bits are left that a double holds exactly.
    least = (found[np.minimum(starts, len(found) - 1)] << np.uint64(BUCKET_BITS)) >> np.uint64(11)
    mantissa, magnitude = np.frexp(least.astype(np.float64))
    packed = (magnitude.astype(np.int64) << MANTISSA_BITS) | ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).clip(0).astype(np.int64)
    if not filled.all():
        packed = packed[orders[np.arange(BUCKETS), filled[orders].argmax(axis=1)]]
    return packed.astype(np.uint16)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()  # on bytes, both know ASCII alone


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers``; the last two null without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _search_orders()
        for batch in by_text_size(batches, "text", SLICE_BYTES):
            sets = [shingles(_words(text.as_py()), width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([registers(s, orders).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key binary, registers binary")


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of ``a`` and ``b`` elements agree.

    The least of k uniform values lies near x with density k * exp(-k * x). Registers agree if both sets' least values
    lie in one cell; within a magnitude all cells are equally wide, so the one in the middle stands for them.
    """
    edges = 0.5 ** np.arange(40)[:, None]
    width = edges / 2 / (1 << MANTISSA_BITS)
    middle = edges * 0.75
    density = [k * np.exp(-middle * k) for k in (np.maximum(n / BUCKETS, 1) for n in (a, b))]
    return (density[0] * density[1] * width * width * (1 << MANTISSA_BITS)).sum(axis=0)


def _look_similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose registers don't rule out a Jaccard similarity of ``percent``."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                        F.col("registers").alias(f"registers_{name}"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                found = [np.frombuffer(b"".join(part.column(f"registers_{s}").to_pylist()), np.uint16).reshape(-1, BUCKETS)
                         for s in "ab"]
                agree = (found[0] == found[1]).mean(axis=1)
                chance = chance_agreement(*(part.column(f"n_{s}").to_numpy() for s in "ab"))
                yield part.select(["a", "b"]).filter(pa.array((agree - chance) / (1 - chance) >= percent / 100 - MARGIN))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    # Sets of too different sizes can't be similar enough, whatever they share.
    possible = both.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return possible.mapInArrow(check, "a bigint, b bigint")


def _similarities(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``a``, ``b`` and how many shingles their full sets have in common (``shared``) and in all (``total``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total, last, leader = [], [], None, None
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                b = b.as_py()
                if b != last:  # leaders come many times in a row
                    last, leader = b, shingles(_words(b), width)
                own = shingles(_words(a.as_py()), width)
                shared.append(len(np.intersect1d(own, leader, assume_unique=True)))
                total.append(len(own) + len(leader) - shared[-1])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
                                             ["a", "b", "shared", "total"])

    text = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(text("a"), "a").join(text("b"), "b").mapInArrow(compare, "a bigint, b bigint, shared bigint, total bigint")


def _band_members(sketches: DataFrame) -> DataFrame:
    """``band`` and ``doc_id`` wherever two or more documents agree on a whole band of registers."""
    length = 2 * BAND_REGISTERS
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 1 + k * length, length)) for k in range(BANDS)])
    banded = sketches.select("doc_id", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return banded.join(shared, "band")


def _with_leader(members: DataFrame) -> DataFrame:
    """``band``, ``doc_id`` and the band's ``leader``."""
    known = members.groupBy("doc_id").agg(F.sum("members").alias("known"))
    leaders = (members.join(known, "doc_id").groupBy("band")
               .agg(F.max_by("doc_id", F.struct("known", -F.col("doc_id"))).alias("leader")))
    return members.join(leaders, "band").select("band", "doc_id", "leader")


def _apart(led: DataFrame, groups: DataFrame) -> DataFrame:
    """``leader``, ``doc_id``, group ``own`` and whether that is ``outside`` the largest one, where a leader's bands hold several."""
    members = (led.select("leader", "doc_id").distinct().join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("leader", "doc_id", F.coalesce("component", "doc_id").alias("own")))
    main = (members.groupBy("leader", "own").count().groupBy("leader")
            .agg(F.max_by("own", F.struct("count", "own")).alias("main"), F.count("*").alias("n")).where("n > 1"))
    return members.join(main, "leader").select("leader", "doc_id", "own", (F.col("own") != F.col("main")).alias("outside"))


def _with_shingles(chosen: DataFrame, width: int) -> DataFrame:
    """The ``chosen`` sketches with their full sets as ``shingles`` in place of their texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_text_size([batch], "text", SLICE_BYTES):
                sets = [shingles(_words(text.as_py()), width) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), part.column("registers"),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "registers", "shingles"])

    return chosen.select("doc_id", "registers", "text").mapInArrow(
        cut, "doc_id bigint, n_shingles bigint, registers binary, shingles binary")


def _cells(apart: DataFrame, sets: DataFrame, cell_shingles: int) -> DataFrame:
    """Each leader's documents dealt to cells ``leader``, ``i``, ``j``, so that all outside ones meet all others in one of them.

    A cell holds about ``cell_shingles`` of either side, where registers count like shingles.
    """
    weight = F.col("n_shingles") + BUCKETS
    parts = lambda of: F.greatest(F.ceil(F.sum(of) / cell_shingles), F.lit(1))
    sized = apart.join(sets.select("doc_id", "n_shingles"), "doc_id")
    parted = sized.join(sized.groupBy("leader").agg(
        parts(F.when(F.col("outside"), weight)).alias("rows"), parts(weight).alias("columns")), "leader")
    number = lambda count: F.pmod(F.xxhash64("doc_id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    asking = parted.where("outside").select("leader", "doc_id", "own", "outside", number("rows").alias("i"), every("columns").alias("j"))
    asked = parted.select("leader", "doc_id", "own", F.lit(False).alias("outside"), number("columns").alias("j"), every("rows").alias("i"))
    return asking.unionByName(asked).join(sets, "doc_id")


def _links_in_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join up all groups of a cell with a pair of ``percent`` or more between them."""

    def compare(table: pa.Table) -> pa.Table:
        ids, own, outside, sizes = (table.column(c).to_numpy().copy() for c in ("doc_id", "own", "outside", "n_shingles"))
        known = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, BUCKETS)
        tokens, places = np.unique(np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint64), return_inverse=True)
        sets = np.split(places, np.cumsum(sizes)[:-1])
        chance = chance_agreement(sizes, sizes)
        links = []
        for x in np.flatnonzero(outside):
            fits = 100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])
            near = np.flatnonzero(fits & ~outside & (own != own[x]))
            agree = (known[near] == known[x]).mean(axis=1)
            near = near[(agree - chance[x]) / (1 - chance[x]) >= percent / 100 - MARGIN]
            if not len(near):
                continue
            held = np.zeros(len(tokens), bool)
            held[sets[x]] = True
            for y in near:
                if own[y] == own[x]:  # joined up by a link just found
                    continue
                shared = np.count_nonzero(held[sets[y]])
                if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                    links.append((ids[x], ids[y]))
                    own[own == own[y]] = own[x]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return cells.groupBy("leader", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def group_near_copies(docs: DataFrame, width: int = 5, percent: int = 85, cell_shingles: int = 500_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words stand
    between ASCII white space and A-Z count as a-z. Two documents are linked if their
    sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more; a
    shorter text is one shingle. ``component_id`` is the smallest ``doc_id`` that links
    lead to, and that document is ``kept``. Null and empty texts have no shingles and
    stay alone. Rows without a ``doc_id`` come back with null in the last two columns.
    Repeated rows of one ``doc_id`` come back as often, and should have one text.
    A task compares sets of about twice ``cell_shingles`` in all.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-copies")
    sketch_documents(docs, width).write.parquet(f"{path}/sketches")
    known = spark.read.parquet(f"{path}/sketches")
    named = known.where("set_key is not null and doc_id is not null")
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    first = named.join(sets, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    _with_leader(_band_members(first)).write.parquet(f"{path}/bands")
    led = spark.read.parquet(f"{path}/bands")
    # Registers and texts are wide: from here on, only those of documents that share a band are moved.
    close = named.select("doc_id", "n_shingles", "registers").join(led.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    close.join(texts, "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{path}/close")
    close = spark.read.parquet(f"{path}/close")
    with_leader = led.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = (_similarities(_look_similar(with_leader, close, percent), close, width)
             .where(f"100 * shared >= {percent} * total").select("a", "b").checkpoint())
    _apart(led, connected_components(links)).write.parquet(f"{path}/apart")
    apart = spark.read.parquet(f"{path}/apart")
    _with_shingles(close.join(apart, "doc_id", "left_semi"), width).write.parquet(f"{path}/sets")
    cells = _cells(apart, spark.read.parquet(f"{path}/sets"), cell_shingles)
    groups = connected_components(links.unionByName(_links_in_cells(cells, percent)))
    by_set = (sets.join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (known.join(by_set, "set_key", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
