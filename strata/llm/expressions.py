"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_CLASS + "+"))


def word_count(text: Column) -> Column:
    """How many words a text has, without building them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def set_aside(docs: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all but the ``used`` columns packed into one, and the expressions that
    give the original columns back. Their names then cannot clash with new columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    packed = docs.select(*used, F.struct(*(others or [F.lit(0)])).alias("_aside"))
    return packed, [F.col(c) if c in used else F.col("_aside").getField(c).alias(c) for c in docs.columns]
