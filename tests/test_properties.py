"""Properties of individual operators on small inputs built here, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.operators import acceptance, incremental, kpis, normalize, quality, star
from churnwise.sources.inputs import SourceTables
from tests.sources import EXTRACT_COLUMNS, write_sources

D = dt.date


def spine_frame(spark, lo, hi):
    bounds = spark.createDataFrame([(lo, hi)], "lo date, hi date")
    return star.calendar_days(bounds)


def brute_force_active(spine_days, subs):
    out = {}
    for d in spine_days:
        users = {u for u, s, e in subs if s <= d and (e is None or e > d)}
        if users:
            out[d] = len(users)
    return out


interval = st.tuples(st.sampled_from(["u1", "u2", "u3"]),
                     st.integers(min_value=-5, max_value=25),
                     st.one_of(st.none(), st.integers(min_value=-5, max_value=30)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, min_size=0, max_size=8))
def test_active_customers_equals_range_join(spark, raw):
    base = D(2024, 1, 1)
    subs = [(u, base + dt.timedelta(days=s), None if e is None else base + dt.timedelta(days=e)) for u, s, e in raw]
    lo, hi = base, base + dt.timedelta(days=20)
    spine = spine_frame(spark, lo, hi)
    frame = spark.createDataFrame(subs, "user_id string, start_date date, end_date date")
    got = {r["date_day"]: r["active_customers"] for r in kpis.active_customers(spine, frame).collect()}
    days = [lo + dt.timedelta(days=i) for i in range(21)]
    assert got == brute_force_active(days, subs)


def test_active_customers_plan_has_no_nested_loop(spark):
    spine = spine_frame(spark, D(2024, 1, 1), D(2024, 3, 1))
    subs = spark.createDataFrame([("u", D(2024, 1, 5), None)], "user_id string, start_date date, end_date date")
    plan = kpis.active_customers(spine, subs)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_first_copy_wins_and_known_users(spark):
    folder = write_sources(
        spark,
        extract=[("C1", None, None, "2024-01-01", "Basic", "1.00", "0", None, None, None, None)],
        events=[
            ("e1", "C1", dt.datetime(2024, 1, 2, 1), "login", '{"source": "web"}'),
            ("e1", "C1", dt.datetime(2024, 1, 2, 1), "login", '{"source": "web"}'),
            ("e2", "C9", dt.datetime(2024, 1, 2, 2), "login", None),
            ("e3", "C1", dt.datetime(2024, 1, 2, 3), "login", '{"source": '),
        ],
        tickets=[
            ("t1", "C1", dt.datetime(2024, 1, 2, 1), "bug", None, None),
            ("t1", "C1", dt.datetime(2024, 1, 2, 1), "billing", dt.datetime(2024, 1, 2, 5), 4),
        ])
    src = SourceTables(spark, folder)
    events = acceptance.accepted_events(src.events(), src.extract())
    assert [r["event_id"] for r in events.collect()] == ["e1"]
    rejected = {(r["record_key"], r["rule"]) for r in acceptance.rejected_events(src.events(), src.extract()).collect()}
    assert rejected == {("e2", "unknown_user"), ("e3", "bad_json")}
    tickets = acceptance.accepted_tickets(src.tickets(), src.extract()).collect()
    assert len(tickets) == 1 and tickets[0]["category"] == "bug"


def test_typed_extract_rules(spark):
    rows = [
        ("C1", "NA", "NA", "2024-01-01", " Pro ", "10.00", "1", "2025-02-30", "rep", "120", "-5"),
        ("C2", "", "EMEA", "2024-01-02", "Pro", "10.01", "2", "31/12/2025", "n/a", "x", "7"),
        ("C3", "#N/A", "na", "2024-01-03", "Basic", "N/A", "0", "2024-06-01", None, None, "10"),
    ]
    folder = write_sources(spark, extract=rows)
    typed = {r["customer_id"]: r for r in normalize.typed_extract(SourceTables(spark, folder).extract()).collect()}
    assert typed["C1"]["region"] is None and typed["C3"]["region"] == "na"
    assert typed["C2"]["industry"] is None and typed["C3"]["industry"] is None
    assert typed["C1"]["renewal_date"] is None and typed["C2"]["renewal_date"] is None
    assert typed["C3"]["renewal_date"] == D(2024, 6, 1)
    assert typed["C1"]["usage_score"] == 120 and typed["C1"]["nps_score"] == -5
    assert typed["C2"]["usage_score"] is None and typed["C2"]["sales_rep"] is None
    assert typed["C3"]["monthly_revenue"] is None
    plans = {r["plan_id"]: r for r in normalize.raw_plans(normalize.typed_extract(SourceTables(spark, folder).extract())).collect()}
    assert plans["pro_m"]["price_usd"] == Decimal("10.01")
    assert plans["pro_m"]["plan_name"] in ("Pro", " Pro ")
    subs = {r["user_id"]: r for r in normalize.raw_subscriptions(normalize.typed_extract(
        SourceTables(spark, folder).extract())).collect()}
    assert subs["C1"]["status"] == "canceled" and subs["C1"]["end_at"] is None
    assert subs["C2"]["status"] == "active"


def test_half_cent_median_rounds_up(spark):
    rows = [(f"C{i}", None, None, "2024-01-01", "Basic", rev, "0", None, None, None, None)
            for i, rev in enumerate(["10.00", "10.01"])]
    folder = write_sources(spark, extract=rows)
    plans = normalize.raw_plans(normalize.typed_extract(SourceTables(spark, folder).extract())).collect()
    assert plans[0]["price_usd"] == Decimal("10.01")


def test_strict_signup_date_fails(spark):
    rows = [("C1", None, None, "31/01/2024", "Basic", "1.00", "0", None, None, None, None)]
    folder = write_sources(spark, extract=rows)
    with pytest.raises(Exception, match="signup_date"):
        normalize.typed_extract(SourceTables(spark, folder).extract()).collect()


def test_missing_columns_named_in_order(spark):
    df = spark.createDataFrame([tuple("x" for _ in EXTRACT_COLUMNS)], ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    with pytest.raises(normalize.MissingColumnsError) as err:
        normalize.require_columns(df.drop("region", "churned"))
    assert err.value.missing == ["churned", "region"]
    report = normalize.missing_column_report(df.drop("region", "churned")).collect()
    assert [(r["column_name"], r["column_rank"]) for r in report] == [("churned", 1), ("region", 2)]
    assert normalize.missing_column_report(df).count() == 0


def test_iso_calendar(spark):
    day = spine_frame(spark, D(2023, 1, 1), D(2023, 1, 1)).first()
    assert (day["year"], day["week"], day["day_of_week"]) == (2023, 52, 7)
    assert spine_frame(spark, D(2024, 1, 2), D(2024, 1, 1)).count() == 0


def test_event_keys_match_brute_force(spark):
    events = [
        ("a", "U", dt.datetime(2024, 1, 1, 10, 0, 5), "login", None),
        ("b", "U", dt.datetime(2024, 1, 1, 9, 59, 59), "api_call", None),
        ("c", "U", dt.datetime(2024, 1, 1, 10, 0, 1), "login", None),
        ("c", "U", dt.datetime(2024, 1, 1, 10, 0, 1), "login", None),
        ("d", "U", dt.datetime(2024, 1, 2, 0, 0, 0), "login", None),
        ("e", "V", dt.datetime(2024, 1, 1, 23, 59, 59, 999999), "login", None),
    ]
    df = spark.createDataFrame(events, "event_id string, user_id string, event_time timestamp_ntz, "
                                       "event_name string, properties_json string")
    got = {r["event_id"]: r["record_key"] for r in incremental.event_keys(df).collect()}
    distinct = sorted(set(events), key=lambda e: (e[1], e[2]))
    expected, seen = {}, {}
    for eid, user, t, name, _ in distinct:
        i = seen.get((user, t.date()), 0)
        seen[(user, t.date())] = i + 1
        expected[eid] = f"evt_{user}_{t:%Y%m%d%H%M}_{name}_{i}"
    assert got == expected


def test_check_unique_and_references(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    bad = {r["k"]: r["rows"] for r in quality.check_unique(df, ["k"]).collect()}
    assert bad == {"a": 2, None: 1}
    with pytest.raises(quality.ConstraintViolation):
        quality.require_unique(df, ["k"], "t")
    parent = spark.createDataFrame([("b",)], "k string")
    assert [r["k"] for r in quality.check_references(df, parent, "k").collect()] == ["a", "a"]


def test_sample_is_repeatable_and_exact(spark):
    users = spark.range(200).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("user_id"))
    first = {r["user_id"] for r in incremental.sample_users(users, 50, 42).collect()}
    again = {r["user_id"] for r in incremental.sample_users(users, 50, 42).collect()}
    assert first == again and len(first) == 50
    assert incremental.sample_users(users, 0).count() == 200
    assert incremental.sample_users(users, 500).count() == 200


def test_user_day_grid_inverted_is_empty(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    assert incremental.user_day_grid(users, D(2024, 1, 1), D(2024, 1, 3)).count() == 6
    assert incremental.user_day_grid(users, D(2024, 1, 3), D(2024, 1, 1)).count() == 0


def test_keyed_upsert(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    merged = incremental.keyed_upsert(target, updates, ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 3), ("c", 4)]
    again = incremental.keyed_upsert(merged, updates, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_ticket_keys(spark):
    tickets = spark.createDataFrame(
        [("x", "U", dt.datetime(2024, 1, 1, 10, 5, 59), "bug", None, None),
         ("y", "U", dt.datetime(2024, 1, 1, 10, 5, 1), "billing", None, 3)],
        "ticket_id string, user_id string, created_at timestamp_ntz, category string, "
        "resolved_at timestamp_ntz, csat int")
    keys = {r["ticket_id"]: r["record_key"] for r in incremental.ticket_keys(tickets).collect()}
    assert keys == {"x": "tkt_U_202401011005", "y": "tkt_U_202401011005"}


def test_csv_scan_binds_by_header(spark, tmp_path):
    from churnwise.sources.csv_extract import csv_scan
    path = tmp_path / "extract.csv"
    # A made-up extract with reordered and extra columns and a doubled quote.
    path.write_text(
        "nps_score,customer_id,industry,region,signup_date,plan_type,monthly_revenue,churned,renewal_date,"
        "sales_rep,usage_score,account_notes\n"
        '7,C1,"Retail, ""big""",NA,2024-01-01,Pro,10.00,0,2025-01-01,rep_1,50,"note"\n')
    typed = normalize.typed_extract(csv_scan(spark, str(path))).first()
    assert typed["customer_id"] == "C1" and typed["industry"] == 'Retail, "big"'
    assert typed["region"] is None and typed["nps_score"] == 7


def test_sample_matches_top_n(spark):
    users = spark.range(3000).select(F.concat(F.lit("U"), F.col("id").cast("string")).alias("user_id"))
    in_order = users.orderBy(incremental.sample_order(7), "user_id").limit(1234)
    expected = {r["user_id"] for r in in_order.collect()}
    got = [r["user_id"] for r in incremental.sample_users(users, 1234, 7).collect()]
    assert len(got) == 1234 and set(got) == expected
    assert incremental.sample_users(users, 2999, 7).count() == 2999
