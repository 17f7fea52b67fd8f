"""Loading jobs: the customer extract, the feeds and the run log.

The warehouse layout and its guarantees are those of
:mod:`churnwise.sources.warehouse`. Every job checks keys and references
before it writes, appends feed rows without duplicates, and moves a loading
job's watermark only after its logs are written, so a job stopped at any point
can be rerun without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import acceptance, history, incremental, normalize, quality
from churnwise.plans.concurrency import run_all
from churnwise.plans.settings import RunSettings
from churnwise.session import new_work_dir
from churnwise.sources import files
from churnwise.sources.inputs import SUBSCRIPTION_CHANGE_COLUMNS, SourceTables
from churnwise.sources.warehouse import Staged, Warehouse, conform

ENTITY_TABLES = ("raw_users", "raw_plans", "raw_subscriptions", "raw_nps")
LOG_TABLES = ("raw_events", "raw_invoices", "raw_tickets")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, schemas=dict(schemas.WAREHOUSE_TABLES))


def counts_frame(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame([(name, int(n)) for name, n in counts], schemas.TABLE_COUNTS)


def ingest_frame(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame([(name, int(a), int(b)) for name, a, b in counts], schemas.INGEST_COUNTS)


def store_violations(wh: Warehouse, found: DataFrame) -> str:
    """Add all violations to the table ``constraint_violations``; returns how many there are and where."""
    added = wh.append("constraint_violations", found.withColumn("found_at", F.current_timestamp()))
    return f"{added} violations in table constraint_violations"


def _validated_entities(wh: Warehouse, extract: DataFrame, loaded_at):
    """Typed extract split into the raw entities, with keys and references checked.

    The typed extract is checkpointed once, which also evaluates the strict
    signup-date and churn checks before anything is written.
    """
    normalize.require_columns(extract)
    everyone = normalize.typed_extract(extract).checkpoint(eager=True)
    typed = without_erased(wh, everyone, F.col("customer_id"))
    tables = {
        "raw_users": normalize.raw_users(typed),
        "raw_plans": normalize.raw_plans(everyone),  # prices don't change when a customer is erased
        "raw_subscriptions": normalize.raw_subscriptions(typed),
        "raw_nps": normalize.raw_nps(typed),
        "raw_user_attributes": normalize.raw_user_attributes(typed, loaded_at),
    }
    keys = {"raw_users": "user_id", "raw_plans": "plan_id", "raw_subscriptions": "subscription_id",
            "raw_nps": "nps_id", "raw_user_attributes": "user_id"}
    checks = [quality.unique_violations(tables[t], [k], t) for t, k in keys.items()]
    checks += [
        quality.null_violations(tables["raw_users"], ["created_at"], "raw_users"),
        quality.null_violations(tables["raw_plans"], ["plan_name", "price_usd", "billing_period"], "raw_plans"),
        quality.null_violations(tables["raw_subscriptions"], ["user_id", "plan_id", "start_at", "status"],
                                "raw_subscriptions"),
        quality.null_violations(tables["raw_nps"], ["user_id", "survey_at"], "raw_nps"),
        quality.reference_violations(tables["raw_subscriptions"], tables["raw_users"], "user_id",
                                     "raw_subscriptions"),
        quality.reference_violations(tables["raw_subscriptions"], tables["raw_plans"], "plan_id",
                                     "raw_subscriptions"),
        quality.reference_violations(tables["raw_nps"], tables["raw_users"], "user_id", "raw_nps"),
    ]
    quality.require_none(checks, lambda found: store_violations(wh, found))
    return tables


def without_erased(wh: Warehouse, rows: DataFrame, user_id) -> DataFrame:
    """``rows`` without those of erased customers; see :mod:`churnwise.plans.erasure`."""
    if not wh.exists("erased_customers"):
        return rows
    return rows.join(wh.read("erased_customers"), F.sha2(user_id, 256) == F.col("user_hash"), "left_anti")


def _emptied(wh: Warehouse, pipeline: str | None) -> list[Staged]:
    """Empty versions of the three raw logs and a run log without ``pipeline``, not yet published."""
    staged = [wh.stage(t, wh.read(t).limit(0)) for t in LOG_TABLES]
    if pipeline is not None:
        staged.append(wh.stage("etl_run_log", wh.read("etl_run_log").where(F.col("pipeline") != F.lit(pipeline))))
    return staged


def reset_pipeline(wh: Warehouse, pipeline: str) -> DataFrame:
    """Empty the three raw logs and drop only ``pipeline``'s watermark; returns the run log."""
    wh.publish(*_emptied(wh, pipeline))
    return wh.read("etl_run_log")


def load_customer_extract(wh: Warehouse, extract: DataFrame, loaded_at, force_reload: bool = False,
                          pipeline: str | None = None) -> DataFrame:
    """Load the extract into the raw entities and refresh the user attributes.

    When users are already loaded and ``force_reload`` is false, the four
    entity tables stay as they are and report 0. A forced reload first empties
    the entities and the three logs and drops ``pipeline``'s watermark, so the
    next ingestion refills the logs from its first-run window. All tables change
    together, so a stopped load changes nothing.
    """
    tables = _validated_entities(wh, extract, loaded_at)
    spark = wh.spark
    loaded = wh.exists("raw_users") and not wh.read("raw_users").isEmpty()
    chosen = ("raw_user_attributes",) if loaded and not force_reload else ENTITY_TABLES + ("raw_user_attributes",)
    staged = run_all({t: (lambda t=t: wh.stage(t, tables[t], sort_within=[_key_of(t)])) for t in chosen})
    wh.publish(*staged.values(), *(_emptied(wh, pipeline) if force_reload else []))
    return counts_frame(spark, [(t, staged[t].rows if t in staged else 0) for t in ENTITY_TABLES + ("raw_user_attributes",)])


def _key_of(table: str) -> str:
    return {"raw_users": "user_id", "raw_plans": "plan_id", "raw_subscriptions": "subscription_id",
            "raw_nps": "nps_id", "raw_user_attributes": "user_id"}[table]


def _feed_frames(src: SourceTables):
    return {"raw_events": src.events(), "raw_invoices": src.invoices(), "raw_tickets": src.tickets()}


def rejects_table(table: str) -> str:
    """Where the rejected rows of a raw log go, with the rule each broke."""
    return f"{table}_rejects"


def append_new(wh: Warehouse, table: str, batch: DataFrame, extract: DataFrame, batch_id: str, maintain=()):
    """Idempotent append of one feed batch: returns (inserted, rejected).

    Accepted rows are reduced to the first copy per key, rows whose key is
    already stored are skipped, and the rest is appended. Rejected rows are
    written unless the same row was rejected by the same rule before, and always
    counted. ``maintain`` names tables that hold sums of the log and how to sum up
    new rows for each. Log, sums and rejects become visible together, so a batch
    stopped anywhere has changed nothing, and one done again changes nothing more.
    """
    key, columns, tag, _ = acceptance.FEEDS[table]
    owner = F.expr("substr(subscription_id, 5)") if table == "raw_invoices" else F.col("user_id")
    # As Parquet, a batch takes a fraction of a checkpoint's space.
    aside = new_work_dir(wh.spark, f"batch-{table}")
    files.note_made(aside)
    tag(without_erased(wh, batch, owner), extract).write.option("compression", "zstd").parquet(aside)
    tagged = wh.spark.read.parquet(aside)
    candidates = tagged.where(F.col(acceptance.RULE).isNull())
    accepted = acceptance.first_per_key(candidates, key, rows=tagged.count()).select(*columns)
    if wh.exists(table):
        accepted = incremental.new_keys_only(accepted, wh.read(table), key, batch_keys=candidates)
    fresh = wh.stage(table, accepted, append=True)
    staged = [fresh] if fresh.rows or not wh.exists(table) else []
    if fresh.rows:
        staged += [wh.stage(sums, build(wh.read_staged(fresh)), append=True, counted=False) for sums, build in maintain]
    rejected_rows = tagged.where(F.col(acceptance.RULE).isNotNull())
    rejected = rejected_rows.count()
    if rejected:
        staged.append(stage_rejects(wh, rejects_table(table), f"{table}:{batch_id}", rejected_rows, key, columns))
    if staged:
        wh.publish(*staged)
    files.remove_made(wh.spark, aside)
    return fresh.rows, rejected


def stage_rejects(wh: Warehouse, table: str, source: str, rejected: DataFrame, key: str, columns) -> Staged:
    """Rejected rows as text with the rule each broke, without those that ``table`` holds already."""
    rows = rejected.select(F.lit(source).alias("source"), F.col(acceptance.RULE).alias("rule"),
                           F.col(key).alias("record_key"), F.to_json(F.struct(*columns)).alias("record"))
    if wh.exists(table):
        rows = rows.join(wh.read(table).select("rule", "record"), ["rule", "record"], "left_anti").select(*rows.columns)
    return wh.stage(table, rows, append=True, counted=False)


def save_watermark(wh: Warehouse, updates: DataFrame) -> DataFrame:
    """Insert or replace run-log rows by pipeline, written as a new snapshot."""
    current = wh.read("etl_run_log")
    merged = incremental.keyed_upsert(current, conform(updates, schemas.RUN_LOG), ["pipeline"])
    wh.replace("etl_run_log", merged)
    return wh.read("etl_run_log")


def window_of(wh: Warehouse, pipeline: str, as_of, lookback_days: int):
    names = wh.spark.createDataFrame([(pipeline,)], "pipeline string")
    row = incremental.incremental_window(wh.read("etl_run_log"), names, as_of, lookback_days).first()
    return row["window_start"], row["window_end"], row["days"]


def ingest_feeds(wh: Warehouse, src: SourceTables, settings: RunSettings = RunSettings(),
                 save_mark: bool = True, extract: DataFrame | None = None) -> DataFrame:
    """Append the feed rows of the days after the watermark, then advance it.

    Returns (table_name, inserted, rejected) per log. The watermark is saved
    last; a run stopped before that inserts nothing when repeated. With
    ``save_mark`` false the caller saves it (see :func:`advance_watermark`)
    once its later steps have succeeded too. ``extract`` stands in for the source
    folder's when that isn't the one that was loaded.
    """
    start, end, days = window_of(wh, settings.pipeline, settings.as_of, settings.lookback_days)
    extract = src.extract() if extract is None else extract
    batch_id = f"{settings.pipeline}:{start}:{end}"
    def ingest(table, feed):
        if days <= 0:
            return 0, 0
        batch = incremental.in_window(feed, acceptance.FEEDS[table][3], start, end)
        return append_new(wh, table, batch, extract, batch_id)

    feeds = _feed_frames(src)
    done = run_all({t: (lambda t=t, f=f: ingest(t, f)) for t, f in feeds.items()})
    counts = [(t, *done[t]) for t in feeds]
    if save_mark:
        advance_watermark(wh, settings)
    return ingest_frame(wh.spark, counts)


def advance_watermark(wh: Warehouse, settings: RunSettings) -> DataFrame:
    """Record ``settings.run_at`` as the pipeline's watermark."""
    mark = wh.spark.createDataFrame([(settings.pipeline, settings.run_at)], schemas.RUN_LOG)
    return save_watermark(wh, mark)


def backfill_feeds(wh: Warehouse, src: SourceTables) -> DataFrame:
    """Append every accepted row of the whole feeds, ignoring and keeping the watermark."""
    extract = src.extract()
    feeds = _feed_frames(src)
    done = run_all({t: (lambda t=t, f=f: append_new(wh, t, f, extract, "backfill")) for t, f in feeds.items()})
    return ingest_frame(wh.spark, [(t, *done[t]) for t in feeds])


def seed_run_log(wh: Warehouse, run_log: DataFrame) -> None:
    """Start a warehouse's run log from an existing one."""
    wh.replace("etl_run_log", conform(run_log, schemas.RUN_LOG))


def forced_reload(wh: Warehouse, src: SourceTables, settings: RunSettings = RunSettings()) -> DataFrame:
    """Rebuild from scratch: clear raw tables, logs and this job's watermark, reload, re-ingest."""
    load_customer_extract(wh, src.extract(), settings.loaded_at, force_reload=True, pipeline=settings.pipeline)
    ingest_feeds(wh, src, settings)
    tables = ENTITY_TABLES + ("raw_user_attributes",) + LOG_TABLES + ("etl_run_log",)
    return counts_frame(wh.spark, [(t, wh.row_count(t)) for t in tables])


def write_subscription_history(wh: Warehouse, src: SourceTables) -> DataFrame:
    """Replace the history of plans held from all subscription changes, and store the rejected changes."""
    extract = src.extract()
    plans = normalize.raw_plans(normalize.typed_extract(extract))
    changes = without_erased(wh, src.subscription_changes(), F.expr("substr(subscription_id, 5)"))
    tagged = history.tag_changes(changes, extract, plans).checkpoint()
    accepted, rejected = (tagged.where(F.col(acceptance.RULE).isNull()), tagged.where(F.col(acceptance.RULE).isNotNull()))
    wh.publish(wh.stage("subscription_history", history.subscription_history(accepted)),
               stage_rejects(wh, "subscription_events_rejects", "subscription_events", rejected, "change_id",
                             SUBSCRIPTION_CHANGE_COLUMNS))
    return wh.read("subscription_history")
