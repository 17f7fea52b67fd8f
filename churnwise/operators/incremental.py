"""Incremental loading: windows, watermarks, sampling, grids and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import calendar


def incremental_window(run_log: DataFrame, pipelines: DataFrame, as_of,
                       lookback_days: int = 7) -> DataFrame:
    """Days each pipeline still has to process.

    ``pipelines`` holds one ``pipeline`` name per row. With a watermark the
    window starts the day after the watermark's date, otherwise at
    ``as_of - lookback_days``; it always ends at ``as_of``. ``days`` is 0 when the
    window is empty (a second run on the watermark's day).
    """
    end = calendar.as_date_literal(as_of)
    marks = (run_log.where(F.col("last_run_at").isNotNull())
             .groupBy("pipeline").agg(F.max("last_run_at").alias("last_run_at")))
    joined = pipelines.select("pipeline").join(marks, on="pipeline", how="left")
    start = F.when(F.col("last_run_at").isNotNull(), F.date_add(F.to_date("last_run_at"), 1)) \
        .otherwise(F.date_sub(end, int(lookback_days)))
    out = joined.select("pipeline", start.alias("window_start"), end.alias("window_end"))
    return out.withColumn(
        "days", F.greatest(F.lit(0), F.datediff("window_end", "window_start") + 1).cast("int"))


def in_window(df: DataFrame, time_col: str, start, end) -> DataFrame:
    """Rows whose date of ``time_col`` lies in [start, end]; written as a time range so
    the predicate reaches the Parquet scan."""
    lo = calendar.as_date_literal(start).cast("timestamp_ntz")
    hi = F.date_add(calendar.as_date_literal(end), 1).cast("timestamp_ntz")
    return df.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))


def keyed_upsert(target: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Insert or replace by key: the target's rows without an update, plus the updates."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(updates.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def new_keys_only(batch: DataFrame, stored: DataFrame, keys, batch_keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (the batch is already one row per key).

    The stored keys are first narrowed to those the batch holds (a semi join,
    which AQE turns into a broadcast of the batch's keys when the batch is
    measured small), so a small batch never shuffles the whole stored log;
    the batch is then anti-joined with those few hits. ``batch_keys`` may give
    the batch's keys from a cheaper plan than ``batch`` itself.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    probe = (batch_keys if batch_keys is not None else batch).select(*keys)
    hits = stored.select(*keys).join(probe, on=keys, how="left_semi")
    return batch.join(hits, on=keys, how="left_anti")


def sample_order(seed: int):
    """The sampling order key: lower-case hex MD5 of '<seed>:<user_id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id")))


def sample_users(users: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` users, repeatably: ordered by md5('<seed>:<user_id>'), then user_id.

    All users when ``n <= 0`` or ``n`` is not below the count. The limit is the
    sampling feature itself. The cut is found without sorting the sample in one
    task: rows are counted per 4-hex-digit hash prefix (at
    most 65,536 counts), the prefix where the running count reaches ``n`` is
    found, and only the rows of that one prefix are ranked.
    """
    ids = users.select("user_id")
    if n <= 0:
        return ids
    keyed = ids.select("user_id", sample_order(seed).alias("_h")).withColumn("_b", F.substring("_h", 1, 4))
    per_bucket = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_bucket.select("_b", "_n", F.sum("_n").over(upto).alias("_upto"))
    cut = cumulative.where(F.col("_upto") >= F.lit(n)).orderBy("_b").select(
        "_b", (F.lit(n) - (F.col("_upto") - F.col("_n"))).alias("_take")).first()
    if cut is None:
        return ids
    bucket, take = cut["_b"], int(cut["_take"])
    below = keyed.where(F.col("_b") < F.lit(bucket)).select("user_id")
    in_cut = Window.partitionBy("_b").orderBy("_h", "user_id")
    edge = (keyed.where(F.col("_b") == F.lit(bucket)).withColumn("_r", F.row_number().over(in_cut))
            .where(F.col("_r") <= F.lit(take)).select("user_id"))
    return below.unionByName(edge)


def restrict_to_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user is in ``users``, columns in their original order."""
    return df.join(users.select("user_id").distinct(), on="user_id", how="left_semi").select(*df.columns)


def user_day_grid(users: DataFrame, start, end) -> DataFrame:
    """One row per user and day of the inclusive window; none when start > end."""
    lo, hi = calendar.as_date_literal(start), calendar.as_date_literal(end)
    return users.select("user_id", F.explode(calendar.day_range(lo, hi)).alias("date_day"))


def billing_schedule(subscriptions: DataFrame, start, end, incremental: bool = False) -> DataFrame:
    """Due invoices per subscription and month of the window, at the plan price.

    lo is the later of the start date and the window start, hi the earlier of
    the end date (the window end when open) and the window end; months run
    from lo's month to hi's month, compared as months. An incremental window
    that starts after the 1st moves to the next month's 1st.
    """
    win_start = calendar.as_date_literal(start)
    win_end = calendar.as_date_literal(end)
    if incremental:
        win_start = F.when(F.dayofmonth(win_start) == 1, win_start) \
            .otherwise(F.add_months(calendar.month_start(win_start), 1))
    lo = F.greatest(F.col("start_date"), win_start)
    hi = F.least(F.coalesce(F.col("end_date"), win_end), win_end)
    months = calendar.month_range(calendar.month_start(lo), calendar.month_start(hi))
    due = subscriptions.select("subscription_id", "user_id", "plan_price_usd",
                               F.explode(months).alias("month"))
    return due.select(
        F.concat(F.lit("inv_"), F.col("subscription_id"), F.lit("_"),
                 F.date_format("month", "yyyyMM")).alias("invoice_id"),
        "subscription_id", "user_id",
        F.col("plan_price_usd").cast("decimal(10,2)").alias("amount_usd"),
        calendar.at_time(F.col("month"), 9).alias("issued_at"))


def event_keys(events: DataFrame) -> DataFrame:
    """A repeatable key per distinct event row:
    ``evt_<user>_<yyyyMMddHHmm>_<name>_<i>``, i counting from 0 in time order
    within the user's calendar day.

    The position within a (user, day) is found in two steps so that no task
    has to sort a busy account's whole day: rows are counted per (user, day,
    minute), a running sum over those at most 1,440 rows gives each minute's
    offset, and rows are numbered only within their minute.
    """
    distinct = events.select("event_id", "user_id", "event_time", "event_name",
                             "properties_json").distinct()
    keyed = distinct.select(
        "*", F.to_date("event_time").alias("_day"),
        (F.hour("event_time") * 60 + F.minute("event_time")).alias("_minute"))
    per_minute = keyed.groupBy("user_id", "_day", "_minute").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("user_id", "_day").orderBy("_minute") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_minute.select("user_id", "_day", "_minute",
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_minute = Window.partitionBy("user_id", "_day", "_minute").orderBy("event_time", "event_id")
    numbered = keyed.join(offsets, on=["user_id", "_day", "_minute"], how="inner").withColumn(
        "_i", F.col("_offset") + F.row_number().over(in_minute) - 1)
    return numbered.select(
        "event_id",
        F.concat_ws("_", F.lit("evt"), F.col("user_id"), calendar.wall_clock_minute_digits(F.col("event_time")),
                    F.col("event_name"), F.col("_i").cast("string")).alias("record_key"))


def pack_event_properties(stg: DataFrame, profile: DataFrame) -> DataFrame:
    """Clean properties JSON: source, integer usage score, and feature for feature_used.

    NULL values are left out of the object. Scores are looked up in a hash map, so the many times
    more events need not be sorted by user.
    """
    scores = profile.select("user_id", F.col("usage_score").cast("int").alias("usage_score")).hint("shuffle_hash")
    joined = stg.join(scores, on="user_id", how="left")
    feature = F.when(F.col("event_name") == F.lit("feature_used"), F.col("feature"))
    packed = F.to_json(F.struct(
        F.get_json_object(F.col("properties_json"), "$.source").alias("source"),
        F.col("usage_score").alias("usage_score"),
        feature.alias("feature")))
    return joined.select("event_id", packed.alias("properties"))


def ticket_keys(tickets: DataFrame) -> DataFrame:
    """A repeatable key per distinct ticket row: ``tkt_<user>_<yyyyMMddHHmm>``.

    Two tickets of one user in the same minute share a key; the idempotent
    append then keeps the first.
    """
    distinct = tickets.select("ticket_id", "user_id", "created_at", "category", "resolved_at", "csat").distinct()
    return distinct.select(
        "ticket_id",
        F.concat_ws("_", F.lit("tkt"), F.col("user_id"),
                    calendar.wall_clock_minute_digits(F.col("created_at"))).alias("record_key"))
