"""Which feed rows the warehouse accepts, and the first copy of each key.

A feed row is accepted when it names a known customer (events and tickets by
``user_id``, invoices by ``subscription_id`` = ``sub_<customer_id>``), and,
for events, its ``properties_json`` is NULL or valid JSON, and, for
invoices, ``amount_usd`` is set. Rows that break a rule are rejects, each
tagged with the first rule it breaks. Among the accepted rows of a key, the
first in arrival order wins.

Known customers are joined, not collected: the join is planned by Spark and
AQE (broadcast when the customer side is measured small, a shuffle join
otherwise, with skewed partitions split). Keeping the first copy uses
``row_number() == 1`` on rows that were dealt out by key, so rows are sorted once, and a
key's copies beyond the first are dropped while they are read. A feed that grows is
dealt to more tasks, so that no task has to sort more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.json import null_or_valid_json
from churnwise.sources.inputs import (ARRIVAL, EVENT_COLUMNS, INVOICE_COLUMNS,
                                      TICKET_COLUMNS)

RULE = "rule"

EVENT_RULES = ("unknown_user", "bad_json")
INVOICE_RULES = ("unknown_subscription", "missing_amount")
TICKET_RULES = ("unknown_user",)


#: Rows that one task sorts at most, about.
TASK_ROWS = 1_000_000
#: More customers than this are too many to send to every task.
BROADCAST_CUSTOMERS = 2_000_000


def known_customers(extract: DataFrame) -> DataFrame:
    """Distinct customer ids of the extract, as ``user_id``."""
    return extract.select(F.col("customer_id").alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()


def known_subscriptions(extract: DataFrame) -> DataFrame:
    return known_customers(extract).select(
        F.concat(F.lit("sub_"), F.col("user_id")).alias("subscription_id"))


def dealt(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` of at most ``rows`` rows, dealt out by ``keys`` so that a task gets about :data:`TASK_ROWS` or fewer."""
    parts = rows // TASK_ROWS + 1
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)  # Spark may join up small partitions
    return df.repartition(parts, *keys)


def first_per_key(df: DataFrame, keys, order_by=ARRIVAL, rows: int = 0) -> DataFrame:
    """The first row of each key in ``order_by`` order. ``rows`` is about how many ``df`` has, if they may be many."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
    df = dealt(df, keys, rows)  # else each scan task sorts its whole split, which unpacks to gigabytes
    return (df.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def _looked_up(parents: DataFrame, extract: DataFrame) -> DataFrame:
    """Parents to join with a feed: if they are many, tasks look them up in a hash map instead of sorting the feed by them."""
    return parents.hint("shuffle_hash") if extract.count() > BROADCAST_CUSTOMERS else parents


def _flag(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_known``: whether its ``key`` has a parent row."""
    marked = parents.select(F.col(key), F.lit(True).alias("_known"))
    return df.join(marked, on=key, how="left")


def tag_events(events: DataFrame, extract: DataFrame) -> DataFrame:
    """Events with ``rule``: NULL when accepted, else the first rule broken."""
    flagged = _flag(events, _looked_up(known_customers(extract), extract), "user_id")
    return flagged.withColumn(RULE, F.when(F.col("_known").isNull(), F.lit("unknown_user"))
                              .when(~null_or_valid_json(F.col("properties_json")), F.lit("bad_json"))
                              ).drop("_known")


def tag_invoices(invoices: DataFrame, extract: DataFrame) -> DataFrame:
    flagged = _flag(invoices, _looked_up(known_subscriptions(extract), extract), "subscription_id")
    return flagged.withColumn(RULE, F.when(F.col("_known").isNull(), F.lit("unknown_subscription"))
                              .when(F.col("amount_usd").isNull(), F.lit("missing_amount"))
                              ).drop("_known")


def tag_tickets(tickets: DataFrame, extract: DataFrame) -> DataFrame:
    flagged = _flag(tickets, _looked_up(known_customers(extract), extract), "user_id")
    return flagged.withColumn(RULE, F.when(F.col("_known").isNull(), F.lit("unknown_user"))).drop("_known")


def _accepted(tagged: DataFrame, key: str, columns, keep_order: bool, rows: int) -> DataFrame:
    firsts = first_per_key(tagged.where(F.col(RULE).isNull()), key, rows=rows)
    cols = list(columns) + ([ARRIVAL] if keep_order else [])
    return firsts.select(*cols)


def _rejected(tagged: DataFrame, source: str, key: str, columns) -> DataFrame:
    return tagged.where(F.col(RULE).isNotNull()).select(
        F.lit(source).alias("source"), F.col(RULE).alias("rule"), F.col(key).alias("record_key"),
        F.to_json(F.struct(*columns)).alias("record"))


def accepted_event_copies(events: DataFrame, extract: DataFrame) -> DataFrame:
    """All accepted events, repeated ones included.

    The JSON rule is checked at the scan, so the text takes part in a shuffle only if a reader asks for it.
    """
    customers = extract.select(F.col("customer_id").alias("user_id"))
    return events.where(null_or_valid_json(F.col("properties_json"))).join(_looked_up(customers, extract), "user_id", "left_semi")


def accepted_events(events: DataFrame, extract: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per accepted ``event_id``, its first accepted copy."""
    firsts = first_per_key(accepted_event_copies(events, extract), "event_id", rows=events.count())
    return firsts.select(*EVENT_COLUMNS, *([ARRIVAL] if keep_order else []))


def accepted_invoices(invoices: DataFrame, extract: DataFrame, keep_order: bool = False) -> DataFrame:
    return _accepted(tag_invoices(invoices, extract), "invoice_id", INVOICE_COLUMNS, keep_order, invoices.count())


def accepted_invoice_copies(invoices: DataFrame, extract: DataFrame) -> DataFrame:
    """All accepted deliveries of invoices with their ``arrival``."""
    return tag_invoices(invoices, extract).where(F.col(RULE).isNull())


def accepted_tickets(tickets: DataFrame, extract: DataFrame, keep_order: bool = False) -> DataFrame:
    return _accepted(tag_tickets(tickets, extract), "ticket_id", TICKET_COLUMNS, keep_order, tickets.count())


def rejected_events(events: DataFrame, extract: DataFrame) -> DataFrame:
    return _rejected(tag_events(events, extract), "raw_events", "event_id", EVENT_COLUMNS)


def rejected_invoices(invoices: DataFrame, extract: DataFrame) -> DataFrame:
    return _rejected(tag_invoices(invoices, extract), "raw_invoices", "invoice_id", INVOICE_COLUMNS)


def rejected_tickets(tickets: DataFrame, extract: DataFrame) -> DataFrame:
    return _rejected(tag_tickets(tickets, extract), "raw_tickets", "ticket_id", TICKET_COLUMNS)


FEEDS = {
    "raw_events": ("event_id", EVENT_COLUMNS, tag_events, "event_time"),
    "raw_invoices": ("invoice_id", INVOICE_COLUMNS, tag_invoices, "issued_at"),
    "raw_tickets": ("ticket_id", TICKET_COLUMNS, tag_tickets, "created_at"),
}
