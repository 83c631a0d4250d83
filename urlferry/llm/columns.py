"""Column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def other_columns(df: DataFrame, *taken: str) -> list[Column]:
    """The columns of ``df`` whose names an operator's result doesn't take.

    Spark resolves names without regard to case, so the comparison does too.
    """
    names = {t.lower() for t in taken}
    return [named(c) for c in df.columns if c.lower() not in names]


def named(name: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())
