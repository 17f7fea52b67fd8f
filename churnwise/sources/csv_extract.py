"""Reading a customer extract delivered as a headed CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, bound by header name (not position); doubled quotes
    inside quoted fields are unescaped and quoted fields may span lines.

    NA tokens and types are handled by
    :func:`churnwise.operators.normalize.typed_extract`, whose ``na_values``
    argument overrides the default token list.
    """
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("inferSchema", "false").option("mode", "FAILFAST")
            .csv(path))
