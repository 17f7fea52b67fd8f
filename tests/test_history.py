"""Plans held over time and the revenue reports on them, against plain Python over shuffled rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import backtest, history, revenue
from churnwise.operators.acceptance import RULE
from churnwise.schemas import RAW_INVOICES

CHANGES = "change_id string, subscription_id string, changed_at timestamp_ntz, change_type string, plan_type string"
PRICES = {"basic_m": Decimal(10), "pro_m": Decimal(50), "free_m": Decimal(0)}


@pytest.fixture(scope="module")
def changes():
    chance = random.Random(4)
    rows = []
    for customer in range(60):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=chance.randrange(200))
        for k in range(chance.randrange(1, 9)):
            kind = "start" if k == 0 else chance.choice(["start", "plan_change", "plan_change", "cancel"])
            rows.append((f"chg_{customer}_{k}", f"sub_u{customer}", at, kind, chance.choice([" Basic", "Pro", "Free"])))
            at += dt.timedelta(days=chance.choice([0, 0, 3, 20, 45, 90]), hours=chance.randrange(3))
    rows += rows[::7]
    chance.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(list(PRICES.items()), "plan_id string, price_usd decimal(10,2)")


def held_daily(changes):
    """Each subscription's plan after each day with a change."""
    last = defaultdict(dict)
    for change_id, subscription, at, kind, plan in sorted(set(changes), key=lambda r: (r[2], r[0])):
        last[subscription][at.date()] = None if kind == "cancel" else plan.strip().lower() + "_m"
    return last


def runs(changes):
    found = []
    for subscription, days in held_daily(changes).items():
        plan = None
        for day in sorted(days):
            if days[day] != plan:
                if plan is not None:
                    found[-1][3] = day
                plan = days[day]
                if plan is not None:
                    found.append([subscription, plan, day, None])
    return sorted(map(tuple, found), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def stored(spark, changes):
    return history.subscription_history(spark.createDataFrame(changes, CHANGES).withColumn(
        "plan_id", F.concat(F.lower(F.trim("plan_type")), F.lit("_m")))).checkpoint()


def test_history_equals_a_plain_walk(changes, stored):
    found = sorted((r.subscription_id, r.plan_id, r.valid_from, r.valid_to) for r in stored.collect())
    assert found == sorted(runs(changes)) and all(r.user_id == r.subscription_id[4:] for r in stored.collect())


def test_rejected_changes_name_their_rule(spark, plans):
    at = dt.datetime(2025, 1, 1)
    rows = [("a", "sub_u1", at, "start", "Pro"), ("b", "sub_x", at, "start", "Pro"), ("c", "sub_u1", at, "Start", "Pro"),
            ("d", "sub_u1", at, "start", "Gold"), ("e", "sub_u1", at, None, "Pro"), ("f", None, at, "start", None)]
    extract = spark.createDataFrame([("u1",), (None,)], "customer_id string")
    found = history.tag_changes(spark.createDataFrame(rows, CHANGES), extract, plans).collect()
    assert {r.change_id: r[RULE] for r in found} == {
        "a": None, "b": "unknown_subscription", "c": "unknown_change_type", "d": "unknown_plan", "e": "unknown_change_type",
        "f": "unknown_subscription"}


def month_ends(first, last):
    month = first.replace(day=1)
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        yield month, following - dt.timedelta(days=1)
        month = following


def test_movements_explain_each_month(changes, stored, plans):
    as_of = dt.date(2026, 5, 20)
    held, first = runs(changes), min(r[2] for r in runs(changes))
    before, seen, want = defaultdict(Decimal), set(), []
    for month, end in month_ends(first, as_of):
        now = defaultdict(Decimal, {s: PRICES[p] for s, p, a, b in held if a <= end and (b is None or b > end)})
        sums, counts = defaultdict(Decimal), defaultdict(int)
        for s in set(now) | set(before):
            x, y = before[s], now[s]
            kind = ("same" if x == y else ("back" if s in seen else "new") if x == 0 else "lost" if y == 0 else "up" if y > x else "down")
            sums[kind] += abs(y - x)
            counts[kind] += 1
        want.append((month, sum(before.values()), *(sums[k] for k in ("new", "back", "up", "down", "lost")), sum(now.values()),
                     counts["up"], counts["down"]))
        before = now
        seen |= {s for s, v in now.items() if v > 0}
    assert sorted(map(tuple, history.mrr_movements(stored, plans, as_of).collect())) == want


def test_retention_follows_the_members_of_the_first_month(spark, changes, stored, plans):
    chance = random.Random(9)
    months = [m for m, _ in month_ends(dt.date(2025, 2, 1), dt.date(2026, 2, 1))]
    bills = [(m, f"sub_u{c}", f"u{c}", Decimal(7)) for c in range(60) for m in months if chance.random() < 0.7]
    signups = {f"u{c}": dt.date(2025, 1 + c % 3, 5) for c in range(60)}
    price = {}
    for month, sub, user, fallback in bills:
        end = next(e for m, e in month_ends(month, month))
        own = [(a, PRICES[p]) for s, p, a, b in runs(changes) if s == sub and a <= end and (b is None or b > month)]
        price[user, month] = max(own)[1] if own else fallback
    want = {}
    for cohort in {d.replace(day=1) for d in signups.values()}:
        mine = {u for u, d in signups.items() if d.replace(day=1) == cohort}
        base = min(m for m, _, u, _ in bills if u in mine)
        members = {u: price[u, base] for u in mine if (u, base) in price}
        for month in (m for m in months if m >= base):
            now = {u: price.get((u, month), Decimal(0)) for u in members}
            want[cohort, month] = (sum(members.values()), sum(now.values()), sum(min(now[u], members[u]) for u in members))
    billing = spark.createDataFrame(bills, "month_start date, subscription_id string, user_id string, mrr_usd decimal(10,2)")
    users = spark.createDataFrame(list(signups.items()), "user_id string, created_at date")
    found = history.revenue_retention(history.billed_mrr(billing, stored, plans), users).collect()
    assert {(r.cohort_month, r.month_start): (r.base_mrr_usd, r.net_mrr_usd, r.gross_mrr_usd) for r in found} == want
    assert all(r.gross_revenue_retention <= min(r.net_revenue_retention, 1) for r in found if r.base_mrr_usd)


def test_reconciliation_compares_first_and_last_copy(spark):
    at, paid = dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 4)
    rows = [("i1", "s", Decimal(10), at, None, None, None), ("i1", "s", Decimal(10), at, paid, None, None),
            ("i2", "s", Decimal(5), at, paid, None, None), ("i2", "s", Decimal(5), at, paid, None, None),
            ("i3", "s", Decimal(9), at, paid, None, None), ("i3", "s", Decimal(4), at, None, paid, "expired_card")]
    copies = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "invoice_id string, subscription_id string, amount_usd decimal(10,2), "
                                   "issued_at timestamp_ntz, paid_at timestamp_ntz, failed_at timestamp_ntz, failure_reason string, arrival int")
    assert [tuple(r) for r in revenue.revenue_reconciliation(copies).collect()] == [
        (dt.date(2025, 3, 1), 3, 2, Decimal("14.00"), Decimal("15.00"), Decimal("1.00"))]


def test_what_came_later_is_unknown(spark):
    day, later = dt.date(2025, 3, 2), dt.datetime(2025, 3, 3)
    issued = dt.datetime(2025, 3, 1, 9)
    rows = [("i1", "s", None, issued, later, issued, "bank_declined"), ("i2", "s", None, issued, issued, later, "bank_declined"),
            ("i3", "s", None, later, None, None, None)]
    found = backtest.known_invoices(spark.createDataFrame(rows, RAW_INVOICES), day).collect()
    assert [(r.invoice_id, r.paid_at, r.failed_at, r.failure_reason) for r in found] == [
        ("i1", None, issued, "bank_declined"), ("i2", issued, None, None)]


@pytest.mark.parametrize("size", [0, 7, 10, 38])
def test_deciles_differ_by_one_at_most(spark, size):
    rows = [(f"u{k:02d}", (k // 3) / 20, float(k % 2)) for k in range(size)]
    found = backtest.risk_deciles(spark.createDataFrame(rows, "user_id string, churn_probability double, label double").repartition(3))
    got = [(r.customers, r.mean_churn_probability) for r in sorted(found.collect())]
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    sizes = [size // 10 + (k < size % 10) for k in range(10) if size // 10 + (k < size % 10)]
    assert [n for n, _ in got] == sizes
    for (n, mean), at in zip(got, [sum(sizes[:k]) for k in range(len(sizes))]):
        assert mean == pytest.approx(sum(r[1] for r in order[at:at + n]) / n)
