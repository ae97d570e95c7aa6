"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: str | Column) -> Column:
    """True when the text is made only of the digits 0-9 (at least one)."""
    return col(c).rlike(_DIGITS)


def digits_to_int(c: str | Column, type_name: str = "int") -> Column:
    """Integer value of a digits-only text, leading zeros allowed; NULL for anything else.

    Spark's cast trims blanks and accepts signs, so the text is checked first.
    """
    return F.when(is_digits(c), col(c).try_cast(type_name))


def not_blank(c: str | Column) -> Column:
    """Neither NULL nor the empty string; a value of spaces is not blank."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def is_blank(c: str | Column) -> Column:
    return col(c).isNull() | (col(c) == F.lit(""))


def level_flag(pp: str | Column, codes: Iterable[int]) -> Column:
    """Membership of a placement code in a level; a NULL code gives false."""
    return F.coalesce(col(pp).isin(list(codes)), F.lit(False))


def round_half_even(x: str | Column, digits: int) -> Column:
    """Rounds a double half to even at ``digits`` decimals and drops negative zero."""
    scale = float(10**digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def null_safe_sum(x: str | Column) -> Column:
    """Sum that is NULL as soon as one term is NULL (as in R), not only when all are."""
    return F.when(F.count(col(x)) == F.count(F.lit(1)), F.sum(col(x)))


def split_fields(c: str | Column, sep: str) -> Column:
    """Splits on a literal one-character separator, keeping empty and trailing pieces."""
    return F.split(col(c), "\\" + sep if sep in ".|$^*+?()[]{}\\" else sep, -1)


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table is unexpectedly large; beyond the bound the planner keeps a
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
