"""Column expressions over whole texts shared by the operators written in Spark functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The text's pieces between runs of ``separators``; empty for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it.

    Needed wherever a lambda looks into an array: a later filter may put the array's expression in place of its
    column, and the lambda would then compute it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def rolling_hashes(hashes: Column, width: int) -> Column:
    """One hash for each run of ``width`` neighbouring elements; empty if there are fewer."""
    def roll(h: Column) -> Column:
        starts = F.when(F.size(h) >= width, F.sequence(F.lit(0), F.size(h) - width))
        return F.coalesce(F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(width)])),
                          F.array().cast("array<bigint>"))

    return let(hashes, roll)
