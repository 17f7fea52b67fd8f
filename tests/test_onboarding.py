"""The onboarding funnel against a walk through each user's events in order."""

import datetime as dt
import random
from collections import Counter

import pytest

from churnwise.operators import kpis
from churnwise.plans import queries

STEPS = ("login", "feature_used", "export_report")


def walked(users, events):
    """``(signups, logged_in, used_feature, exported_report)`` per signup month."""
    counts = {}
    for user, signup in users:
        taken = 0
        own = [(at, STEPS.index(name)) for who, at, name in events if who == user and name in STEPS
               and 0 <= (at.date() - signup).days < 30]
        for _, step in sorted(own):  # of events at one time, earlier steps come first
            taken += step == taken
        month = counts.setdefault(signup.replace(day=1), Counter())
        month.update(range(taken + 1))
    return {month: tuple(n[k] for k in range(4)) for month, n in counts.items()}


def as_dict(df):
    rows = df.collect()
    found = {r.cohort_month: (r.signups, r.logged_in, r.used_feature, r.exported_report) for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_orders_of_steps(spark):
    """Events made up for the test: few different times, so that ties and the edges of the window occur."""
    pick = random.Random(5)
    users = [(f"u{k}", dt.date(2025, pick.randint(1, 3), pick.randint(1, 28))) for k in range(300)]
    events = [(user, dt.datetime.combine(signup, dt.time()) + dt.timedelta(days=pick.choice([-1, 0, 0, 3, 29, 30]), hours=pick.choice([0, 23])),
               pick.choice([*STEPS, "LOGIN", "page_view"])) for user, signup in users for _ in range(pick.randint(0, 6))]
    found = kpis.onboarding_funnel_monthly(spark.createDataFrame(users, "user_id string, created_at date"),
                                           spark.createDataFrame(events + events[:50], "user_id string, event_time timestamp_ntz, event_name string"))
    assert as_dict(found) == walked(users, events)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_source_tables(spark, request, folder):
    built = queries.layers(spark, request.getfixturevalue(folder))
    users = [(r.user_id, r.created_at) for r in built.raw_users.select("user_id", "created_at").collect()]
    by_user = {}
    for r in built.raw_events.select("user_id", "event_time", "event_name").collect():
        by_user.setdefault(r.user_id, []).append(tuple(r))
    want = {}
    for user in users:
        for month, counts in walked([user], by_user.get(user[0], [])).items():
            want[month] = tuple(map(sum, zip(want.get(month, (0,) * 4), counts)))
    assert as_dict(built.onboarding_funnel_monthly) == want
