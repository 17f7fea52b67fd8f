"""Parsing of the text values found in a customer extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that a spreadsheet-style CSV reader treats as missing: these exact
# strings (case-sensitive, not trimmed) become NULL, as does the empty string.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

DATE_FORMAT = "yyyy-MM-dd"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def null_if_na(col: Column, na_values=NA_TOKENS) -> Column:
    """NULL for an empty cell or an NA token, otherwise the text unchanged."""
    tokens = list(na_values)
    cond = (col == F.lit(""))
    if tokens:
        cond = cond | col.isin(tokens)
    return F.when(cond, F.lit(None).cast("string")).otherwise(col)


def parse_date(col: Column, fmt: str = DATE_FORMAT) -> Column:
    """The calendar date the text spells in ``fmt``, NULL if it is not one."""
    parsed = F.try_to_date(col, fmt)
    if fmt == DATE_FORMAT:
        parsed = F.when(col.rlike(_DATE_TEXT), parsed)
    return parsed


def strict_date(col: Column, column_name: str, fmt: str = DATE_FORMAT) -> Column:
    """Like :func:`parse_date`, but a NULL or malformed value fails the job."""
    parsed = parse_date(col, fmt)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{column_name} is missing or not a {fmt} date: "),
                               F.coalesce(col, F.lit("NULL")))),
    ).otherwise(parsed).cast("date")


def is_integer_text(col: Column) -> Column:
    return col.rlike(_INTEGER_TEXT)


def parse_int(col: Column) -> Column:
    """The integer written, NULL for anything that is not an integer."""
    return F.when(is_integer_text(col), F.trim(col).try_cast("int"))


def strict_int(col: Column, column_name: str) -> Column:
    parsed = parse_int(col)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{column_name} is missing or not an integer: "),
                               F.coalesce(col, F.lit("NULL")))),
    ).otherwise(parsed).cast("int")


def is_decimal_text(col: Column) -> Column:
    return col.rlike(_DECIMAL_TEXT)


def parse_money(col: Column) -> Column:
    """Dollars as decimal(10,2), rounded half up to the cent; NULL if not a number."""
    exact = F.when(is_decimal_text(col), F.trim(col).try_cast("decimal(38,10)"))
    return F.round(exact, 2).try_cast("decimal(10,2)")


def money_from_cents(cents: Column) -> Column:
    """Exact decimal(10,2) dollars from a whole number of cents."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
