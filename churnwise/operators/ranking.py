"""Places in a global order without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_place(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, counting from 1 in the given order.

    Spark sorts by ranges; a row's place is its place in its range plus the sizes of the ranges before it, of which
    there are as many as partitions. ``rows`` is computed twice, so checkpoint it if it is costly.
    """
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn("place", F.col("_before") + within + 1).drop("_part", "_before", "_at"))
