"""Fingerprints of documents that tell how far two texts are apart in edit distance.

Order MinHash: a text's word k-mers get occurrence numbers, so that repeats count,
and each of 64 random orders picks its two smallest ones. Their order in the text
is kept, and the hash of the pair is one element of the fingerprint. Texts agree
in an element only if they share both k-mers in the same order, which a plain
MinHash of sets does not see.

The 64 orders are rotations of one: each starts at another point of the circle
of hash values, so a text is hashed and sorted once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.expressions import let, rolling_hashes, split_words

ORDERS = 64
KMER = 3
#: The low bits of a value hold the k-mer's place in the text, the others its hash; all ones mark a starting point.
PLACE = (1 << 24) - 1
IDS_PER_RANGE = 1024


def _numbered(placed: Column) -> Column:
    """Give the second and later occurrences of a k-mer hashes of their own. ``placed`` is sorted."""

    def occurrence(k: Column) -> Column:  # how many equal hashes stand before k, found by halving steps
        steps = F.array(*[F.lit(1 << b) for b in range(23, -1, -1)])
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            (k - n - step >= 0) & (_hash(placed[F.greatest(k - n - step, F.lit(0))]) == _hash(placed[k])),
            n + step).otherwise(n))

    return F.transform(placed, lambda v, k: F.when(
        (k > 0) & (_hash(placed[F.greatest(k - 1, F.lit(0))]) == _hash(v)),
        _hash(F.xxhash64(_hash(v), occurrence(k))).bitwiseOR(_place(v))).otherwise(v))


def _hash(value: Column) -> Column:
    return value.bitwiseAND(F.lit(~PLACE))


def _place(value: Column) -> Column:
    return value.bitwiseAND(F.lit(PLACE))


def with_signature(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of 64 numbers under ``name``.

    Texts of fewer than three words count as one k-mer; without words all elements are 0.
    """
    points = F.array(*[F.lit(_signed((j << 58) | PLACE)) for j in range(ORDERS)])
    hashes, kmers, placed, numbered, marked = (f"_{name}_{k}" for k in range(5))
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(hashes, F.transform(split_words(F.col(text)), lambda w: F.xxhash64(w)))
    df = df.withColumn(kmers, F.when(F.size(hashes) >= KMER, rolling_hashes(F.col(hashes), KMER)).otherwise(whole))
    df = df.withColumn(placed, F.sort_array(F.transform(kmers, lambda h, i: _hash(h).bitwiseOR(
        F.least(i, F.lit(PLACE - 1)).cast("bigint")))))
    df = df.withColumn(numbered, F.sort_array(let(F.col(placed), _numbered)))
    df = df.withColumn(marked, F.sort_array(F.concat(F.col(numbered), points)))
    found = let(F.col(marked), lambda m: F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: _place(m[i]) == PLACE))

    def element(kmers: Column, at: Column, j: Column) -> Column:
        first, second = kmers[(at - j) % F.size(kmers)], kmers[(at - j + 1) % F.size(kmers)]
        in_text = _place(first) <= _place(second)
        return F.xxhash64(_hash(F.when(in_text, first).otherwise(second)),
                          _hash(F.when(in_text, second).otherwise(first))).bitwiseAND(F.lit(0xFFFFFFFF))

    signature = F.when(F.size(numbered) > 0, let(
        F.col(numbered), lambda n: F.transform(found, lambda at, j: element(n, at, j)))).otherwise(
        F.array_repeat(F.lit(0).cast("bigint"), ORDERS))
    return df.withColumn(name, signature).drop(hashes, kmers, placed, numbered, marked)


def _signed(value: int) -> int:
    """The 64 bits of ``value`` as a signed number, counted from the smallest one."""
    return value - (1 << 63)


def likeness(a: Column, b: Column) -> Column:
    """An estimate from 0 to 1 of the share of k-mers that two texts have in common, in order.

    Two k-mers must agree at once in each element, so the root of the share of equal elements is taken.
    """
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.sqrt(equal / F.lit(float(ORDERS)))


def as_text(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, the ``columns`` of the document with the next larger ``doc_id``; the last is followed by the first.

    Documents are sorted within ranges of ids. The first document of each range
    is sent along to the range before it, as the one that follows its last.
    """
    start = F.col("doc_id") - F.pmod("doc_id", F.lit(IDS_PER_RANGE))
    firsts = docs.groupBy(start.alias("ids")).agg(F.min("doc_id").alias("doc_id"))
    by_range = Window.orderBy("ids")
    before = F.coalesce(F.lag("ids").over(by_range), F.max("ids").over(Window.partitionBy()))
    firsts = firsts.select("doc_id", before.alias("ids_before"))
    if docs.select(F.min("doc_id"), F.max("doc_id")).where(
            F.expr(f"`max(doc_id)` - `min(doc_id)` < {IDS_PER_RANGE} * 1000000L")).count():
        firsts = F.broadcast(firsts)  # a million rows of two numbers at most
    first_only = F.col("ids_before").isNotNull()
    dealt = docs.join(firsts, "doc_id", "left").withColumn("dealt", F.explode(F.when(
        first_only, F.array(F.struct(start.alias("ids"), F.lit(False).alias("sent")),
                            F.struct(F.col("ids_before").alias("ids"), F.lit(True).alias("sent"))))
        .otherwise(F.array(F.struct(start.alias("ids"), F.lit(False).alias("sent"))))))
    in_range = Window.partitionBy("dealt.ids").orderBy("dealt.sent", "doc_id")
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(in_range))
            .where("not dealt.sent").drop("dealt", "ids_before"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of a copy whose second half comes from the next document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null
    text is empty. In the copy, the last half of the characters (rounded down)
    gives way to as many from the start of the next document, or all it has.
    Equal texts have equal fingerprints. Returns ``doc_id``, ``text``,
    ``edited``, the two ``signature`` arrays and that of the next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    followed = with_next(with_signature(texts, "text", "signature"), ["text", "signature"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    changed = followed.select("doc_id", "text", "signature", F.col("next.signature").alias("next_signature"),
                              edited.alias("edited"))
    return with_signature(changed, "edited", "edited_signature")
