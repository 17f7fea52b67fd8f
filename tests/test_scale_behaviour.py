"""Results that must not depend on how Spark runs the job, and plan-shape checks."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnwise.operators import churn_model, marts
from churnwise.plans import queries
from churnwise.plans.queries import DEFAULTS
from churnwise.sources.inputs import read_feed


def test_approx_counts_within_five_percent(spark, sf_medium):
    exact = {r["date_day"]: r["dau"] for r in queries.daily_active_users(spark, sf_medium).collect()}
    approx = {r["date_day"]: r["dau_estimate"] for r in queries.approx_daily_active_users(spark, sf_medium).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    mau = {r["month_start"]: r["mau"] for r in queries.monthly_active_users(spark, sf_medium).collect()}
    est = {r["month_start"]: r["mau_estimate"] for r in queries.approx_monthly_active_users(spark, sf_medium).collect()}
    assert set(mau) == set(est) and all(abs(est[m] - mau[m]) <= 0.05 * mau[m] for m in mau)


def test_churn_model_beats_chance_on_held_out_customers(spark, sf_medium):
    lay = queries.layers(spark, sf_medium)
    features = churn_model.churn_features(lay.user_profile, lay.raw_subscriptions, lay.fact_daily_activity,
                                          lay.fact_monthly_billing, lay.fact_daily_support, DEFAULTS.as_of)
    train, test = features.randomSplit([0.7, 0.3], seed=7)
    model = churn_model.fit_churn_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    assert auc > 0.6
    scored = queries.churn_propensity_model(spark, sf_medium)
    active = lay.raw_subscriptions.where(F.col("status") == "active").count()
    assert scored.count() == active
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_churn_features_end_before_the_churn(spark, sf_small):
    lay = queries.layers(spark, sf_small)

    def features(activity):
        found = churn_model.churn_features(lay.user_profile, lay.raw_subscriptions, activity, lay.fact_monthly_billing,
                                           lay.fact_daily_support, DEFAULTS.as_of)
        return {tuple(r) for r in found.where("label = 1").collect()}

    activity = lay.fact_daily_activity.select("user_id", "activity_date", "event_count", "feature_used_count").checkpoint()
    ends = lay.fact_churn.select("user_id", "churn_date")
    later = ends.select("user_id", "churn_date", F.lit(50).cast("long"), F.lit(50).cast("long")).toDF(*activity.columns)
    before = features(activity)
    assert before and before == features(activity.unionByName(later))


def test_partition_count_does_not_change_results(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = queries.kpi_daily(spark, sf_small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = queries.kpi_daily(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("name", ["stg_tickets", "event_keys", "stg_events"])
def test_session_time_zone_does_not_change_results(spark, sf_small, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = getattr(queries, name)(spark, sf_small).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        b = getattr(queries, name)(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("name", ["kpi_daily", "cohort_retention", "user_daily", "event_keys",
                                  "pack_event_properties", "subscription_monthly", "feed_duplicate_keys"])
def test_no_python_in_plans(spark, sf_small, name):
    plan = getattr(queries, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_signups_sum_to_user_count(spark, sf_small):
    total = queries.daily_signups(spark, sf_small).agg(F.sum("new_signups")).first()[0]
    assert total == queries.raw_users(spark, sf_small).count()


def test_user_daily_is_days_times_users(spark, sf_small):
    lay = queries.layers(spark, sf_small)
    days = lay.dim_date.where(F.col("date_day") >= F.date_sub(F.lit(DEFAULTS.as_of), DEFAULTS.days_back)).count()
    assert lay.user_daily.count() == days * lay.dim_user.count()


def test_user_days_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(marts, "PANEL_ROWS", 3)
    day = F.to_date(F.lit("2025-01-01"))
    spine = spark.range(5).select(F.date_add(day, F.col("id").cast("int")).alias("date_day"))
    users = spark.range(4).selectExpr("concat('u', id) user_id", "'a' industry", "'b' region", "'c' sales_rep", "date'2024-01-01' signup_date",
                                      "1 usage_score", "2 nps_score", "3 base_mrr")
    activity = spark.range(3).select(F.date_add(day, F.col("id").cast("int")).alias("activity_date"), F.lit("u1").alias("user_id"),
                                     (F.col("id") + 7).alias("event_count"), F.lit(1).alias("active_flag"), F.lit(2).alias("feature_used_count"))
    support = spark.range(1).select(day.alias("support_date"), F.lit("u2").alias("user_id"), F.lit(4).alias("tickets_created"),
                                    F.lit(1.5).alias("avg_resolution_hours"), F.lit(None).cast("double").alias("avg_csat"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        panel = marts.user_daily(spine, users, activity, support, "2025-01-05")
        plan = panel._jdf.queryExecution().executedPlan().toString()
        found = {(r.user_id, r.date_day.day): (r.event_count, r.tickets_created, r.avg_resolution_hours) for r in panel.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.index(", 7), REPARTITION_BY_NUM") < plan.index("Join")  # 20 rows, 3 in a task, whatever the joins chose
    assert "Exchange" not in plan[:plan.index("Generate")]  # whatever is done after users expand to their days
    assert len(found) == 20 and {k: v for k, v in found.items() if v != (0, 0, None)} == {
        ("u1", 1): (7, 0, None), ("u1", 2): (8, 0, None), ("u1", 3): (9, 0, None), ("u2", 1): (0, 4, 1.5)}


def test_first_copy_is_limited_before_the_shuffle(spark, sf_small):
    plan = queries.stg_events(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" not in plan  # that sorted a scan task's whole split


def test_rows_are_dealt_by_key_before_they_are_sorted(spark, sf_small):
    plan = queries.stg_events(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("hashpartitioning(event_id")
    assert "REPARTITION_BY_COL" in plan[dealt:].split("\n")[0]
    assert "Limit" not in plan[dealt:] and "Sort [event_id" not in plan[dealt:]


def test_arrival_names_files_within_the_table(spark, tmp_path):
    for part in ("b", "a"):
        spark.range(2).coalesce(1).write.parquet(str(tmp_path / "product_events.parquet" / f"day={part}"))
    found = read_feed(spark, str(tmp_path), "product_events").orderBy("arrival").collect()
    assert [(r.day, r.arrival.pos) for r in found] == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]
    assert all(r.arrival.file.startswith(("/day=", "/day%3D")) for r in found)


def test_hot_account_and_replayed_key(spark):
    import datetime as dt
    from collections import Counter

    from churnwise.operators import acceptance, incremental, staging, star
    from churnwise.sources.inputs import SourceTables
    from tests.sources import write_sources

    extract = [(f"C{i}", None, None, "2024-01-01", "Basic", "1.00", "0", None, None, None, None) for i in range(20)]
    events = []
    for i in range(900):
        user = "C0" if i % 3 == 0 else f"C{1 + i % 19}"
        t = dt.datetime(2024, 1, 1 + i % 5, i % 24, i % 60, i % 7)
        events.append((f"e{i}", user, t, "feature_used" if i % 4 == 0 else "login", None))
    hot = ("hot", "C0", dt.datetime(2024, 1, 3, 12, 0, 0), "login", "{}")
    events += [hot] * 450
    folder = write_sources(spark, extract=extract, events=events)
    src = SourceTables(spark, folder)
    accepted = acceptance.accepted_events(src.events(), src.extract())
    assert accepted.count() == 901
    fact = {(r["activity_date"], r["user_id"]): (r["event_count"], r["feature_used_count"])
            for r in star.fact_daily_activity(staging.stg_events(accepted)).collect()}
    expected = Counter()
    feature = Counter()
    for eid, user, t, name, _ in set(events):
        expected[(t.date(), user)] += 1
        feature[(t.date(), user)] += name == "feature_used"
    assert fact == {k: (v, feature[k]) for k, v in expected.items()}
    keys = incremental.event_keys(src.events())
    assert keys.count() == 901 and keys.select("record_key").distinct().count() == 901


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    from churnwise.operators import acceptance

    monkeypatch.setattr(acceptance, "TASK_ROWS", 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        rows = spark.range(2000).selectExpr("id % 1000 as key", "id as arrival")
        firsts = acceptance.first_per_key(rows, "key", rows=2000).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in firsts.groupBy("task").count().collect()]
        assert len(sizes) > 10 and max(sizes) <= 100
        assert firsts.where("arrival < 1000").count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_events_are_not_sorted_by_user_to_find_scores(spark, sf_small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lay = queries.layers(spark, sf_small)
        plan = queries.incremental.pack_event_properties(lay.stg_events, lay.user_profile)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin [user_id" in plan and "SortMergeJoin [user_id" not in plan[:plan.index("Window")]
