"""Which plan each subscription held when, and what that did to recurring revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import calendar
from churnwise.operators.acceptance import RULE, known_subscriptions
from churnwise.operators.normalize import plan_id_of

CHANGE_TYPES = ("start", "plan_change", "cancel")
MOVEMENTS = ("new", "reactivated", "expansion", "contraction", "churned")


def _no_money():
    return F.lit(0).cast("decimal(20,2)")


def tag_changes(changes: DataFrame, extract: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscription changes with their ``plan_id`` and ``rule``: NULL when accepted, else the first rule broken.

    A change needs a customer of the extract, a known type and a plan that is sold.
    """
    known = known_subscriptions(extract).withColumn("_known", F.lit(True))
    sold = plans.select("plan_id", F.lit(True).alias("_sold")).distinct()
    tagged = (changes.withColumn("plan_id", plan_id_of(F.col("plan_type")))
              .join(known, "subscription_id", "left").join(sold, "plan_id", "left"))
    typed = F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False))
    return tagged.withColumn(RULE, F.when(F.col("_known").isNull(), F.lit("unknown_subscription"))
                             .when(~typed, F.lit("unknown_change_type"))
                             .when(F.col("_sold").isNull(), F.lit("unknown_plan"))).drop("_known", "_sold")


def subscription_history(accepted: DataFrame) -> DataFrame:
    """One row per subscription and unbroken run of days on one plan.

    ``valid_to`` is the first day no longer on the plan, NULL while it is held. Of several changes on one day the
    latest counts, at equal times the one with the greatest ``change_id``. Arrival order and copies don't matter.
    """
    held = F.when(F.col("change_type") != "cancel", F.col("plan_id"))
    daily = (accepted.groupBy("subscription_id", F.to_date("changed_at").alias("valid_from"))
             .agg(F.max(F.struct("changed_at", "change_id", held.alias("plan_id")))["plan_id"].alias("plan_id")))
    by_day = Window.partitionBy("subscription_id").orderBy("valid_from")
    turns = daily.withColumn("_before", F.lag("plan_id").over(by_day)).where(~F.col("plan_id").eqNullSafe(F.col("_before")))
    return (turns.withColumn("valid_to", F.lead("valid_from").over(by_day)).where("plan_id is not null")
            .select("subscription_id", F.expr("substr(subscription_id, 5)").alias("user_id"), "plan_id", "valid_from", "valid_to"))


def plan_held_on(history: DataFrame, day) -> DataFrame:
    """``subscription_id`` and ``plan_id`` of the plans held on ``day``."""
    day = calendar.as_date_literal(day)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(
        "subscription_id", "plan_id")


def _month_end_changes(history: DataFrame, plans: DataFrame) -> DataFrame:
    """``subscription_id``, ``month_start`` and ``mrr`` for each month whose end may differ from the month before."""
    first, after = calendar.month_start(F.col("valid_from")), calendar.month_start(F.col("valid_to"))
    priced = (history.join(plans.select("plan_id", F.coalesce("price_usd", _no_money()).alias("mrr")), "plan_id")
              .withColumn("first", first).withColumn("after", after)
              .where("after is null or first < after"))  # the others are over before their month's end
    ends = priced.where("after is not null").select("subscription_id", F.col("after").alias("month_start"), _no_money().alias("mrr"))
    return (priced.select("subscription_id", F.col("first").alias("month_start"), "mrr").unionByName(ends)
            .groupBy("subscription_id", "month_start").agg(F.sum("mrr").alias("mrr")))


def mrr_movements(history: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Opening and closing recurring revenue of each month and the changes between them, by kind.

    A subscription counts with its plan's price on a month's last day. Months run from the first plan held to
    ``as_of``'s, quiet ones included.
    """
    last = calendar.month_start(calendar.as_date_literal(as_of))
    order = Window.partitionBy("subscription_id").orderBy("month_start")
    changes = (_month_end_changes(history, plans).where(F.col("month_start") <= last)
               .withColumn("before", F.coalesce(F.lag("mrr").over(order), _no_money()))
               .withColumn("most", F.coalesce(F.max("mrr").over(order.rowsBetween(Window.unboundedPreceding, -1)), _no_money())))
    kind = (F.when(F.col("mrr") == F.col("before"), None)
            .when(F.col("before") == 0, F.when(F.col("most") > 0, "reactivated").otherwise("new"))
            .when(F.col("mrr") == 0, "churned").when(F.col("mrr") > F.col("before"), "expansion").otherwise("contraction"))
    changed = changes.withColumn("kind", kind).withColumn("amount", F.abs(F.col("mrr") - F.col("before")))
    sums = changed.groupBy("month_start").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(f"{k}_mrr_usd") for k in MOVEMENTS],
        F.count_if(F.col("kind") == "expansion").alias("upgrades"), F.count_if(F.col("kind") == "contraction").alias("downgrades"))
    months = history.agg(calendar.month_start(F.min("valid_from")).alias("first")).select(
        F.explode(calendar.month_range(F.col("first"), last)).alias("month_start"))
    filled = months.join(sums, "month_start", "left").select(
        "month_start", *[F.coalesce(f"{k}_mrr_usd", _no_money()).alias(f"{k}_mrr_usd") for k in MOVEMENTS],
        F.coalesce("upgrades", F.lit(0)).alias("upgrades"), F.coalesce("downgrades", F.lit(0)).alias("downgrades"))
    change = F.expr("new_mrr_usd + reactivated_mrr_usd + expansion_mrr_usd - contraction_mrr_usd - churned_mrr_usd")
    closing = F.sum(change).over(Window.orderBy("month_start"))  # one row per month
    money = lambda c: c.cast("decimal(20,2)")
    return filled.withColumn("closing", closing).select(
        "month_start", money(F.col("closing") - change).alias("opening_mrr_usd"),
        *[money(F.col(f"{k}_mrr_usd")).alias(f"{k}_mrr_usd") for k in MOVEMENTS],
        money(F.col("closing")).alias("closing_mrr_usd"), "upgrades", "downgrades")


def billed_mrr(billing: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """Each billed subscription and month with the price of the plan it held last in that month.

    Where it held none, the month's billed ``mrr_usd`` counts.
    """
    held = history.join(plans.select("plan_id", "price_usd"), "plan_id").select("subscription_id", "valid_from", "valid_to", "price_usd")
    overlaps = ((F.col("h.valid_from") <= F.last_day("month_start"))
                & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") > F.col("month_start"))))
    joined = billing.alias("b").join(held.alias("h"), (F.col("b.subscription_id") == F.col("h.subscription_id")) & overlaps, "left")
    return joined.groupBy("b.subscription_id", "b.user_id", "month_start").agg(
        F.coalesce(F.max_by("price_usd", "valid_from"), F.first("mrr_usd"), _no_money()).alias("mrr"))


def revenue_retention(billed: DataFrame, users: DataFrame) -> DataFrame:
    """Net and gross revenue retention of the subscriptions billed in each signup cohort's first billed month.

    Gross retention counts no member above its first month; members without a bill count 0 in that month.
    """
    cohorts = billed.join(users.select("user_id", calendar.month_start(F.col("created_at")).alias("cohort_month")), "user_id")
    bounds = cohorts.groupBy("cohort_month").agg(F.min("month_start").alias("base_month"))
    members = (cohorts.join(bounds, "cohort_month").where("month_start = base_month")
               .select("subscription_id", "cohort_month", "base_month", F.col("mrr").alias("base_mrr")))
    sums = (members.join(billed.select("subscription_id", "month_start", "mrr"), "subscription_id").where("month_start >= base_month")
            .groupBy("cohort_month", "month_start").agg(F.sum("mrr").alias("net"), F.sum(F.least("mrr", "base_mrr")).alias("gross")))
    bases = members.groupBy("cohort_month", "base_month").agg(F.sum("base_mrr").alias("base"))
    last = billed.agg(F.max("month_start").alias("last"))  # one row
    months = bases.crossJoin(F.broadcast(last)).withColumn(
        "month_start", F.explode(calendar.month_range(F.col("base_month"), F.col("last"))))
    money = lambda name: F.coalesce(name, _no_money()).cast("decimal(20,2)")
    share = lambda name: F.when(F.col("base") != 0, money(name).cast("double") / F.col("base").cast("double"))
    return months.join(sums, ["cohort_month", "month_start"], "left").select(
        "cohort_month", "month_start", money("base").alias("base_mrr_usd"), money("net").alias("net_mrr_usd"),
        money("gross").alias("gross_mrr_usd"), share("net").alias("net_revenue_retention"),
        share("gross").alias("gross_revenue_retention"))
