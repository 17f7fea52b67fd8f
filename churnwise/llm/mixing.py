"""Mix document sources to target weights in fixed-length blocks of words.

The documents of a source stand one after the other and are cut into blocks.
The mix is a row of slots: each source gets as many as its target asks for,
every slot is dealt to a random output shard (so a shard's counts by source are
a multinomial draw), and a pseudorandom permutation of the source's block
numbers says which block a slot holds. Slots and blocks then meet in a join.
Everything is a function of ids and sizes, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.expressions import split_words

BLOCK_WORDS = 64
#: Running sums are taken over id ranges of this many documents, then over the ranges.
RANGE_IDS = 4096
#: Multipliers for permutations modulo a source's number of blocks; one that divides the number is passed over.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549)


def source_targets(sized: DataFrame, weights=(1, 2, 3), most_copies: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` words for every source of ``sized``.

    Weights repeat over the sources in code point order, null last. Targets share
    the size of all documents by weight, but stop at ``most_copies`` times their
    source's own size; what is cut there is shared among the others again. The
    level at which sharing ends is found in one pass over the sources, ordered by
    how soon they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1))
               .withColumn("most", most_copies * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    level = ((F.sum("source_size").over(everywhere) - F.sum("most").over(fills) + F.col("most"))
             / (F.sum("weight").over(everywhere) - F.sum("weight").over(fills) + F.col("weight")))
    sources = sources.withColumn("level", level)
    shared = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere)
    return sources.select("source", "source_size", "weight",
                          F.least("most", F.coalesce(shared, F.lit(0.0)) * F.col("weight")).alias("target"))


def permuted(index: Column, count: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of 0..count-1 for each combination of ``keys``."""
    usable = F.filter(F.array(*[F.lit(p) for p in PRIMES]), lambda p: count % p != 0)
    factor = usable[F.pmod(F.xxhash64(*keys), F.size(usable)).cast("int")] % count
    shift = F.pmod(F.xxhash64(*keys, F.lit(1)), count)
    wide = "decimal(19,0)"
    return ((index.cast(wide) * factor.cast(wide) + shift) % count.cast(wide)).cast("bigint")


def mixed_pieces(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                 shard_slots: int = 8192, seed: int = 7) -> DataFrame:
    """The mix, one row per piece of a document in a slot.

    Columns: ``shard``, ``slot`` (its number within the source), ``source``,
    ``doc_id``, ``first_word`` (in the document) and ``n_words``. ``sized`` has
    ``doc_id``, ``source`` and ``size`` in words; documents without words never
    occur. The last slot of a source may hold only the head of its block, which
    brings the source's total to its target.
    """
    ranged = sized.where("size > 0").withColumn("ids", F.col("doc_id") - F.pmod("doc_id", F.lit(RANGE_IDS)))
    inside = Window.partitionBy("source", "ids").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("source").orderBy("ids").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("source", "ids").agg(F.sum("size").alias("range_size"))
              .select(F.col("source").alias("range_source"), F.col("ids").alias("range_ids"),
                      F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start")))
    placed = (ranged.withColumn("end_in_range", F.sum("size").over(inside))
              .join(ranges, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("ids") == F.col("range_ids")))
              .withColumn("start", F.col("range_start") + F.col("end_in_range") - F.col("size"))
              .withColumn("end", F.col("start") + F.col("size")))
    blocks = placed.select("source", "doc_id", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))

    blocks_of = F.ceil(F.col("source_size") / block_words)
    plan = (targets.where("source_size > 0 and target > 0").withColumn("blocks", blocks_of)
            .withColumn("share", F.col("target") * F.col("blocks") / F.col("source_size")))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("share").over(Window.partitionBy()) / shard_slots))
    chunk = 1 << 16  # slots are listed in chunks, so that no row unfolds into the slots of a whole source
    tasks = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, else the few chunks end in one task
    slots = (plan.withColumn("shards", shards)
             .withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil("share") - 1,
                                                       F.lit(chunk).cast("bigint"))))
             .repartition(tasks, "source", "first")
             .withColumn("slot", F.explode(F.sequence(F.col("first"), F.least(F.col("first") + chunk, F.ceil("share")) - 1)))
             .select(F.col("source").alias("slot_source"), "slot",
                     F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), "shards").alias("shard"),
                     permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"),
                              F.floor(F.col("slot") / F.col("blocks"))).alias("slot_block"),
                     F.least(F.lit(1.0), F.col("share") - F.col("slot")).alias("part"),
                     F.col("source_size").alias("stream_end")))
    block_start = F.col("block") * block_words
    taken_to = block_start + F.ceil(F.col("part") * (F.least(F.lit(block_words), F.col("stream_end") - block_start)))
    first = F.greatest("start", block_start)
    # There are as many slots as blocks, though Spark expects few from so few sources: keep it from a broadcast.
    return (blocks.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block")))
            .select("shard", "slot", "source", "doc_id", (first - F.col("start")).alias("first_word"),
                    (F.least("end", taken_to) - first).alias("n_words"))
            .where("n_words > 0"))


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words between white space; 0 for a null text."""
    return docs.select("doc_id", "source", F.size(split_words(F.col("text"))).cast("bigint").alias("size"))


def mix_sources(docs: DataFrame, weights=(1, 2, 3), most_copies: int = 3) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored,
    and rows with one id and source count as one document. Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``taken``. No document
    is taken more than ``most_copies`` times: a source's slots run through all
    its blocks before one comes again. An empty table gives an empty mix.
    """
    sized = sizes(docs).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    targets = source_targets(sized, weights, most_copies)
    pieces = mixed_pieces(sized, targets)
    taken = (sized.withColumn("taken", F.lit(0).cast("bigint"))
             .unionByName(pieces.select("doc_id", "source", F.lit(0).cast("bigint").alias("size"),
                                        F.col("n_words").alias("taken")))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken")))
    known = targets.select(F.col("source").alias("target_source"), "source_size", "target")
    return (taken.join(known, F.col("source").eqNullSafe(F.col("target_source")))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
