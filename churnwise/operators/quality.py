"""Data-quality checks that stand in for database constraints.

Each check returns its violations as a DataFrame; :func:`require_unique` and
:func:`require_references` raise when there are any, which is how writers
refuse bad input before publishing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import values
from churnwise.functions.json import is_valid_json


class ConstraintViolation(ValueError):
    """A key or reference check failed."""


def check_unique(df: DataFrame, keys) -> DataFrame:
    """Keys that are NULL or occur more than once, with their number of rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null)


def require_unique(df: DataFrame, keys, table: str) -> None:
    bad = check_unique(df, keys).limit(5).collect()
    if bad:
        raise ConstraintViolation(f"{table}: duplicate or NULL key {list(keys) if not isinstance(keys, str) else [keys]}: "
                                  + "; ".join(str(r.asDict()) for r in bad))


def check_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``child_key`` has no parent row."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(parents, on=child_key, how="left_anti")


def require_references(child: DataFrame, parent: DataFrame, child_key: str, table: str,
                       parent_key: str | None = None) -> None:
    bad = check_references(child, parent, child_key, parent_key).select(child_key).limit(5).collect()
    if bad:
        raise ConstraintViolation(f"{table}.{child_key} has no parent for: "
                                  + ", ".join(str(r[0]) for r in bad))


def require_not_null(df: DataFrame, columns, table: str) -> None:
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    bad = df.where(cond).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"{table}: NULL in a required column of {list(columns)}: {bad[0].asDict()}")


def orphan_rows(child: DataFrame, parent: DataFrame, table: str, column: str,
                parent_key: str | None = None) -> DataFrame:
    """Missing parent values with the number of child rows (copies included) holding each."""
    orphans = check_references(child.select(column), parent, column, parent_key)
    return orphans.groupBy(F.col(column).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("child_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_value", "child_rows")


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys held by more than one row, plus one NULL-key row when any key is NULL.

    ``copies`` counts the rows of a key and ``versions`` its distinct whole
    rows (1 means pure replays). Whole rows are compared by a hash of all their
    columns (a 96-bit pair of hashes), so each key's group is reduced map-side
    and never collected. Hashes skip NULLs, so each column's NULL flag is hashed too.
    """
    cols = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]
    per_version = (df.select(F.col(key).alias("key_value"), F.xxhash64(*cols).alias("_h64"),
                             F.hash(*cols).alias("_h32"))
                   .groupBy("key_value", "_h64", "_h32").agg(F.count(F.lit(1)).alias("_n")))
    per_key = per_version.groupBy("key_value").agg(F.sum("_n").alias("copies"),
                                                  F.count(F.lit(1)).alias("versions"))
    return per_key.where((F.col("copies") > 1) | F.col("key_value").isNull()).select(
        F.lit(table).alias("table_name"), "key_value",
        F.col("copies").cast("long"), F.col("versions").cast("long"))


def unique_violations(df: DataFrame, keys, table: str) -> DataFrame:
    """(check, detail) rows for duplicate or NULL keys of ``df``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    bad = check_unique(df, keys)
    detail = F.to_json(F.struct(*[F.col(k) for k in keys], F.col("rows")))
    return bad.select(F.lit(f"{table}: duplicate or NULL key {keys}").alias("check"), detail.alias("detail"))


def null_violations(df: DataFrame, columns, table: str) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond).select(F.lit(f"{table}: NULL in {list(columns)}").alias("check"),
                                 F.to_json(F.struct(*[F.col(c) for c in columns])).alias("detail"))


def reference_violations(child: DataFrame, parent: DataFrame, child_key: str, table: str,
                         parent_key: str | None = None) -> DataFrame:
    orphans = check_references(child.select(child_key), parent, child_key, parent_key)
    return orphans.select(F.lit(f"{table}.{child_key} has no parent").alias("check"),
                          F.col(child_key).cast("string").alias("detail"))


def require_none(violations, store: Callable[[DataFrame], str], sample: int = 5) -> None:
    """Run several checks as one Spark job; raise with a sample of each failed check.

    ``store`` is given all violations before the error is raised and returns where they are.
    """
    found = reduce(DataFrame.unionByName, [v.limit(sample) for v in violations]).collect()
    if found:
        by_check = {}
        for row in found:
            by_check.setdefault(row["check"], []).append(row["detail"])
        stored = store(reduce(DataFrame.unionByName, violations))
        examples = "; ".join(f"{c}: {', '.join(map(str, d))}" for c, d in by_check.items())
        raise ConstraintViolation(f"{stored}; for example {examples}")


def count_if(condition) -> F.Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def column_violations(extract: DataFrame, events: DataFrame, invoices: DataFrame,
                      tickets: DataFrame, na_values=values.NA_TOKENS) -> DataFrame:
    """Count NULL required values and values that do not fit their type.

    One aggregate pass per table, every rule a ``count_if``; rows are counted
    with copies. Extract values are read after NA tokens become NULL.
    """
    def na(c):
        return values.null_if_na(F.col(c).cast("string"), na_values)

    extract_checks = {
        ("customer_id", "null"): na("customer_id").isNull(),
        ("signup_date", "null"): na("signup_date").isNull(),
        ("plan_type", "null"): na("plan_type").isNull(),
        ("churned", "null"): na("churned").isNull(),
        ("signup_date", "bad_date"): na("signup_date").isNotNull() & values.parse_date(na("signup_date")).isNull(),
        ("monthly_revenue", "bad_number"): na("monthly_revenue").isNotNull() & values.parse_money(na("monthly_revenue")).isNull(),
        ("churned", "bad_number"): na("churned").isNotNull() & values.parse_int(na("churned")).isNull(),
        ("usage_score", "bad_number"): na("usage_score").isNotNull() & values.parse_int(na("usage_score")).isNull(),
        ("nps_score", "bad_number"): na("nps_score").isNotNull() & values.parse_int(na("nps_score")).isNull(),
    }
    event_checks = {
        ("user_id", "null"): F.col("user_id").isNull(),
        ("event_time", "null"): F.col("event_time").isNull(),
        ("event_name", "null"): F.col("event_name").isNull(),
        ("properties_json", "bad_json"): ~is_valid_json(F.col("properties_json")),
    }
    invoice_checks = {
        ("subscription_id", "null"): F.col("subscription_id").isNull(),
        ("amount_usd", "null"): F.col("amount_usd").isNull(),
        ("issued_at", "null"): F.col("issued_at").isNull(),
    }
    ticket_checks = {
        ("user_id", "null"): F.col("user_id").isNull(),
        ("created_at", "null"): F.col("created_at").isNull(),
    }

    def tally(df, table, checks):
        aggs = [count_if(cond).alias(f"c{i}") for i, cond in enumerate(checks.values())]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{col}', '{rule}', c{i}" for i, (col, rule) in enumerate(checks))
        return wide.select(F.lit(table).alias("table_name"), F.expr(
            f"stack({len(checks)}, {stack}) as (column_name, rule, violations)")).select(
            "table_name", "column_name", "rule", F.col("violations").cast("long"))

    parts = [tally(extract, "customer_extract", extract_checks),
             tally(events, "product_events", event_checks),
             tally(invoices, "invoices", invoice_checks),
             tally(tickets, "tickets", ticket_checks)]
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict) -> DataFrame:
    """Row count of each named DataFrame, one aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("long")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
