"""Remove lines that repeat, word for word or nearly so, anywhere in the corpus.

Lines that differ are normalised and get a 90-bit SimHash. Lines that agree in one of its
three blocks meet in a join, and so do lines that share one of a few runs of
three words: a changed word in five flips about 18 of the 90 bits, too many for
blocks alone. Within a block, all lines that are not in one group yet are
compared: the SimHash tells which pairs are near, and the edit distance between
the lines' words decides which are links. Of each connected group of lines one
occurrence stays: the first by document and line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.expressions import let, rolling_hashes
from churnwise.session import new_work_dir

#: Votes on five bits are summed in one number, in lanes of 12 bits whose highest stays free for the verdict.
LANE, LANES = 12, 5
#: Six such numbers make a block of 30 bits.
BLOCKS, BLOCK_SUMS = 3, 6
LOWEST = sum(1 << LANE * k for k in range(LANES))
MOST_COUNTED = (1 << LANE - 1) - 1
#: Lines also meet by runs of words. Of two lines with a fifth of the words changed, about a third of the runs are equal.
RUN, RUN_KEYS = 3, 12
#: Of 60 SimHash bits, about 12 differ between lines with a fifth of the words changed, and 30 between unrelated ones.
FARTHEST = 26
#: A block of more lines is compared in several parts.
BLOCK_LINES = 1000


def normalised(line: Column) -> Column:
    """Lower case, every run of other characters than letters and digits as one space."""
    return F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` from 0, ``line`` and its ``line_key`` of every line; none for a null text."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select("doc_id", "line_no", F.xxhash64("line").alias("line_key"), "line"))


def simhashes(lines: DataFrame) -> DataFrame:
    """``line_key``, number of words ``n`` and SimHash ``blocks`` of lines given by ``line_key`` and ``words``.

    Each word votes on every bit. Votes are summed in parts of fewer than 2,048 words; only very long lines have several.
    """
    tokens = (lines.select("line_key", F.posexplode("words").alias("at", "word"))
              .select("line_key", F.floor(F.col("at") / MOST_COUNTED).cast("int").alias("part"),
                      F.xxhash64("word").alias("h1"), F.xxhash64("word", F.lit(1)).alias("h2")))
    sums = []
    for k in range(BLOCKS * BLOCK_SUMS):
        source, shift = ("h1", k) if k < LANE else ("h2", k - LANE)
        sums.append(F.sum(F.shiftrightunsigned(source, shift).bitwiseAND(F.lit(LOWEST))).alias(f"s{k}"))
    voted = tokens.groupBy("line_key", "part").agg(F.count("*").alias("n"), *sums)
    # A lane's highest bit is set if more than half of the words voted for its bit.
    voted = voted.withColumn("short", (MOST_COUNTED - F.floor(F.col("n") / 2)) * F.lit(LOWEST))
    blocks = []
    for at in range(0, len(sums), BLOCK_SUMS):
        verdicts = [F.shiftright((F.col(f"s{at + k}") + F.col("short")).bitwiseAND(F.lit(LOWEST << LANE - 1)), k)
                    for k in range(BLOCK_SUMS)]
        blocks.append(reduce(Column.bitwiseOR, verdicts))
    part = F.struct("n", F.array(*blocks).alias("blocks"), F.array(*[f"s{k}" for k in range(len(sums))]).alias("sums"))
    return (voted.groupBy("line_key").agg(F.sum("n").alias("n"), F.collect_list(part).alias("parts"))
            .select("line_key", "n", F.when(F.size("parts") == 1, F.col("parts")[0]["blocks"]).otherwise(joint_blocks(F.col("parts")))
                    .alias("blocks")))


def joint_blocks(parts: Column) -> Column:
    """The SimHash blocks of a line from the votes of all its parts."""
    words = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total + part["n"])

    def bit(block: int, k: int, lane: int) -> Column:
        votes = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total + F.shiftrightunsigned(
            part["sums"][block * BLOCK_SUMS + k], LANE * lane).bitwiseAND(F.lit((1 << LANE) - 1)))
        return F.when(votes * 2 > words, F.lit(1 << LANE * lane + LANE - 1 - k)).otherwise(F.lit(0)).cast("bigint")

    return F.array(*[reduce(Column.bitwiseOR, [bit(block, k, lane) for k in range(BLOCK_SUMS) for lane in range(LANES)])
                     for block in range(BLOCKS)])


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def letters(hashes: Column) -> Column:
    """One of 51,200 characters for each word, so that edit distance counts words and long lines stay cheap."""
    codes = F.transform(hashes, lambda h: F.hex(F.pmod(h, F.lit(0xC800)) + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def run_keys(hashes: Column) -> Column:
    """The smallest hashes of the line's runs of three words; all of them for lines of up to 14 words.

    A line of five words also gets a key without its middle word, whose change leaves no run of three.
    """
    runs = F.slice(F.sort_array(F.array_distinct(rolling_hashes(hashes, RUN))), 1, RUN_KEYS)
    around = F.when(F.size(hashes) == 5, F.array(F.xxhash64(*[F.get(hashes, F.lit(k)) for k in (0, 1, 3, 4)])))
    return F.concat(runs, F.coalesce(around, F.array().cast("array<bigint>")))


def comparable_lines(lines: DataFrame, least_words: int) -> DataFrame:
    """``line_key``, ``line`` (as :func:`letters`), ``sketch`` and ``keys`` of each different line of enough words.

    Lines that differ only in case or punctuation have different ``line_key`` but everything else in common.
    """
    different = lines.groupBy("line_key").agg(F.first("line").alias("line"))
    words = different.select("line_key", F.split(normalised(F.col("line")), " ").alias("words"))
    texts = words.select("line_key", let(word_hashes(F.col("words")), lambda hashes: F.struct(
        letters(hashes).alias("line"), run_keys(hashes).alias("runs"))).alias("text"))
    # The votes tell the number of words: a filter on the texts would compute them twice.
    voted = simhashes(words).where(F.col("n") >= least_words)
    sketch = F.col("blocks")[0].bitwiseOR(F.shiftrightunsigned(F.col("blocks")[1], BLOCK_SUMS))
    block_keys = F.transform("blocks", lambda bits, k: F.xxhash64(k, bits))
    return (texts.join(voted, "line_key")
            .select("line_key", "text.line", sketch.alias("sketch"), F.concat(block_keys, "text.runs").alias("keys")))


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether at most ``100 - percent`` of a hundred words must be changed, added or removed between two lines."""
    most = F.floor(F.greatest(F.length(a), F.length(b)) * (100 - percent) / 100).cast("int")
    return F.call_function("levenshtein", a, b, most) >= 0  # -1 beyond the limit


def _links(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` of line keys ``a`` and ``b`` whose lines are similar."""
    left = lines.select(F.col("line_key").alias("a"), F.col("line").alias("line_a"))
    right = lines.select(F.col("line_key").alias("b"), F.col("line").alias("line_b"))
    return (pairs.distinct().join(left, "a").join(right, "b")
            .where(similar(F.col("line_a"), F.col("line_b"), percent)).select("a", "b").checkpoint())


def _alike(percent: int) -> Column:
    """Whether lengths and SimHashes leave it open that two lines are similar; spares most pairs the comparison."""
    few_edits = F.abs(F.col("words") - F.col("words_a")) * 100 <= F.greatest("words", "words_a") * (100 - percent)
    return few_edits & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("sketch_a"))) <= FARTHEST)


def similar_lines(lines: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar lines that have one of their ``keys`` in common.

    ``lines`` has ``line_key``, ``line`` (as :func:`letters`), ``sketch`` (60 SimHash bits) and ``keys``. The lines
    of one key are a block. All are first compared with one of them, which joins up large groups of near copies.
    Then every line outside the block's largest group is compared with all lines of other groups.
    """
    spark = lines.sparkSession
    path = new_work_dir(spark, "line-blocks")
    keyed = lines.select("line_key", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("line_key").alias("low"), F.count("*").alias("size")).where("size > 1")
    keyed.join(shared, "key").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    brief = lines.select("line_key", "sketch", F.length("line").alias("words"))
    lows = brief.select(F.col("line_key").alias("low"), F.col("sketch").alias("sketch_a"), F.col("words").alias("words_a"))
    stars = (members.where("line_key <> low").select("low", "line_key").distinct().join(brief, "line_key").join(lows, "low")
             .where(_alike(percent)).select(F.col("low").alias("a"), F.col("line_key").alias("b")))
    links = _links(stars, lines, percent)

    groups = connected_components(links)
    grouped_lines = (brief.join(groups, F.col("line_key") == F.col("node"), "left")
                     .select("line_key", "sketch", "words", F.coalesce("component", "line_key").alias("group")))
    grouped = members.where("size > 2").join(grouped_lines, "line_key").select("key", "low", *grouped_lines.columns)
    main = (grouped.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max("n").alias("most"), F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("size"))
            .where("most < size").select("key", "main", F.ceil(F.col("size") / BLOCK_LINES).alias("parts")))
    apart = grouped.where("line_key <> low").join(main, "key")
    # The outer lines of a large block are dealt to several parts, and each part meets the whole block.
    outside = apart.where("group <> main").select("key", F.pmod(F.xxhash64("line_key"), "parts").alias("part"), *[
        F.col(c).alias(f"{c}_a") for c in ("line_key", "sketch", "words", "group")])
    everyone = apart.select("key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                            "line_key", "sketch", "words", "group", "main")
    once = (F.col("group") == F.col("main")) | (F.col("line_key_a") < F.col("line_key"))
    pairs = (outside.join(everyone, ["key", "part"]).where((F.col("group") != F.col("group_a")) & once & _alike(percent))
             .select(F.least("line_key", "line_key_a").alias("a"), F.greatest("line_key", "line_key_a").alias("b")))
    return links.unionByName(_links(pairs, lines, percent))


def repeated_lines(docs: DataFrame, least_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``line_no`` and ``group`` of all lines that repeat an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines that
    are equal once normalised repeat each other, and so do lines of a similarity of
    ``percent`` or more that a SimHash block or a run of words brings together; groups are
    connected. Lines of fewer than ``least_words`` words never count, nor do null texts.
    Rows that share a ``doc_id`` are one document: their lines of one number are one place, and no repeats of each other.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "line-groups")
    lines = numbered_lines(docs)
    comparable_lines(lines, least_words).write.parquet(f"{path}/lines")
    different = spark.read.parquet(f"{path}/lines")
    groups = connected_components(similar_lines(different, percent))
    counted = (different.select("line_key").join(groups, F.col("line_key") == F.col("node"), "left")
               .select("line_key", F.coalesce("component", "line_key").alias("group")))
    grouped = lines.select("doc_id", "line_no", "line_key").join(counted, "line_key").select("doc_id", "line_no", "group")
    firsts = (grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    return grouped.join(firsts, "group").where(F.struct("doc_id", "line_no") != F.col("first")).select("doc_id", "line_no", "group")


def drop_repeated_lines(docs: DataFrame, least_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all columns, repeated lines taken out of ``text``, and ``removed_lines``, their numbers.

    Texts without a repeated line stay as they are; a text that loses all its lines is empty.
    """
    removed = (repeated_lines(docs, least_words, percent).groupBy(F.col("doc_id").alias("_doc"))
               .agg(F.array_sort(F.collect_set("line_no")).alias("_removed")))
    none = F.array().cast("array<int>")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    return (docs.join(removed, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
            .withColumn("removed_lines", F.coalesce("_removed", none)).drop("_doc", "_removed"))
