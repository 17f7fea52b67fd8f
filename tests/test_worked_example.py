"""The five-customer example worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from churnwise.operators import incremental, marts, scoring
from churnwise.plans.layers import Layers
from churnwise.plans.settings import RunSettings
from churnwise.sources.inputs import SourceTables
from tests.sources import write_example

D = dt.date


@pytest.fixture(scope="module")
def lay(spark):
    folder = write_example(spark)
    return Layers.from_sources(SourceTables(spark, folder), RunSettings(as_of=D(2024, 2, 3)))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_plans(lay):
    assert rows(lay.raw_plans, "plan_id", "price_usd") == [("basic_m", Decimal("15.00")), ("pro_m", Decimal("70.00"))]


def test_kpi_daily(lay):
    got = rows(lay.kpi_daily, "date_day", "dau", "active_customers", "new_signups", "churned_users",
               "tickets_created", "invoices_failed", "paid_revenue_usd")
    assert got == [
        (D(2024, 1, 30), 1, 2, 2, 0, 0, 0, Decimal("0.00")),
        (D(2024, 1, 31), 2, 3, 1, 0, 2, 0, Decimal("0.00")),
        (D(2024, 2, 1), 2, 3, 1, 1, 0, 1, Decimal("15.00")),
        (D(2024, 2, 2), 0, 3, 1, 1, 1, 0, Decimal("0.00")),
        (D(2024, 2, 3), 1, 3, 0, 0, 0, 0, Decimal("0.00")),
    ]
    rates = dict(rows(lay.kpi_daily, "date_day", "churn_rate"))
    assert rates[D(2024, 1, 30)] == 0.0
    assert rates[D(2024, 2, 1)] == pytest.approx(1 / 3)


def test_retention(lay):
    got = rows(lay.cohort_retention, "cohort_month", "active_month", "months_since_signup", "cohort_size",
               "active_users", "retention_rate")
    assert got == [
        (D(2024, 1, 1), D(2024, 1, 1), 0, 3, 2, pytest.approx(2 / 3)),
        (D(2024, 1, 1), D(2024, 2, 1), 1, 3, 2, pytest.approx(2 / 3)),
        (D(2024, 2, 1), D(2024, 2, 1), 0, 2, 1, 0.5),
    ]


def test_scores(lay):
    profile = lay.user_profile
    activity = dict(rows(scoring.activity_score(profile), "user_id", "activity_rate"))
    assert activity == {"A": pytest.approx(3.24), "B": pytest.approx(0.96), "C": pytest.approx(2.1),
                        "D": pytest.approx(1.91), "E": pytest.approx(4.0)}
    support = {r["user_id"]: (r["ticket_probability"], r["baseline_csat"])
               for r in scoring.support_risk(profile).collect()}
    assert support["A"] == (pytest.approx(0.002), 4)
    assert support["B"] == (pytest.approx(0.0036), 2)
    assert support["C"] == (pytest.approx(0.002), 4)
    assert support["D"] == (pytest.approx(0.002), 4)
    assert support["E"] == (pytest.approx(0.0022), 2)
    schedule = incremental.billing_schedule(lay.stg_subscriptions, D(2024, 1, 27), D(2024, 2, 3))
    risk = {r["user_id"]: r["failure_probability"] for r in scoring.payment_risk(schedule, profile).collect()}
    assert risk == {"A": pytest.approx(0.05), "B": pytest.approx(0.35), "C": pytest.approx(0.05),
                    "D": pytest.approx(0.075), "E": pytest.approx(0.15)}


def test_churn_and_summary(lay):
    assert sorted(r["user_id"] for r in lay.fact_churn.collect()) == ["B", "D", "E"]
    churned = sorted(r["user_id"] for r in lay.customer_churn_summary.collect() if r["is_churned"] == 1)
    assert churned == ["B", "C", "D", "E"]


def test_support_fact(lay):
    got = rows(lay.fact_daily_support, "support_date", "user_id", "tickets_created", "avg_resolution_hours",
               "avg_csat")
    assert got == [(D(2024, 1, 31), "B", 2, 1.5, 2.0), (D(2024, 2, 2), "C", 1, None, None)]


def test_subscription_monthly(lay):
    got = rows(lay.subscription_monthly, "subscription_id", "month_start", "churned_flag")
    assert len(got) == 4
    assert [g for g in got if g[2] == 1] == [("sub_B", D(2024, 2, 1), 1)]


def test_user_daily(lay):
    panel = marts.user_daily(lay.dim_date, lay.dim_user, lay.fact_daily_activity, lay.fact_daily_support,
                             D(2024, 2, 3), days_back=2)
    assert panel.count() == 15


def test_billing_schedule_runs(lay):
    first = incremental.billing_schedule(lay.stg_subscriptions, D(2024, 1, 27), D(2024, 2, 3))
    assert sorted((r["user_id"], r["issued_at"].month) for r in first.collect()) == [
        ("A", 1), ("A", 2), ("B", 1), ("B", 2), ("C", 1), ("C", 2), ("D", 2), ("E", 2)]
    second = incremental.billing_schedule(lay.stg_subscriptions, D(2024, 2, 4), D(2024, 3, 20), incremental=True)
    assert sorted(r["user_id"] for r in second.collect()) == ["A", "C", "D"]
    ids = {r["invoice_id"] for r in first.collect()}
    assert "inv_sub_A_202401" in ids
    assert all(r["issued_at"].hour == 9 and r["issued_at"].day == 1 for r in first.collect())


def test_feature_and_dim_date(lay):
    feats = {r["event_id"]: r["feature"] for r in lay.stg_events.collect()}
    assert feats["e2"] == "alerts" and feats["e6"] is None and feats["e1"] is None
    days = [r["date_day"] for r in lay.dim_date.orderBy("date_day").collect()]
    assert days[0] == D(2024, 1, 30) and days[-1] == D(2024, 2, 3) and len(days) == 5
