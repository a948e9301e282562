"""Row-level derived features: family size, cabin deck, cohort flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def family_size(sibsp: str | Column = "sibsp", parch: str | Column = "parch") -> Column:
    """Relatives aboard plus the passenger."""
    return _c(sibsp) + _c(parch) + F.lit(1)


def family_size_group(size: str | Column) -> Column:
    """1 for travelling alone, 2 for 2-4, 3 for 5-6, else 4."""
    s = _c(size)
    return (F.when(s == 1, 1).when(s.between(2, 4), 2).when(s.between(5, 6), 3)
            .otherwise(4).cast("bigint"))


# Named family-size bands; sizes not listed (such as 9, 10 or 12) get no band.
FAMILY_SIZE_BANDS = {1: "Alone", 2: "Small", 3: "Small", 4: "Small", 5: "Medium",
                     6: "Medium", 7: "Large", 8: "Large", 11: "Large"}


def family_size_band(size: str | Column) -> Column:
    s = _c(size)
    expr = None
    for k, v in FAMILY_SIZE_BANDS.items():
        expr = F.when(s == k, F.lit(v)) if expr is None else expr.when(s == k, F.lit(v))
    return expr


def cabin_clean(cabin: str | Column) -> Column:
    """Cabin with null replaced by the empty string."""
    return F.coalesce(_c(cabin), F.lit(""))


def cabin_first_letter(cabin: str | Column) -> Column:
    """First character of the cleaned cabin ('' when empty); deck T reads as A."""
    first = F.substring(cabin_clean(cabin), 1, 1)
    return F.when(first == "T", F.lit("A")).otherwise(first)


def deck_group(letter: str | Column) -> Column:
    """ABC, DE, FG, else M (empty included)."""
    x = _c(letter)
    return (F.when(x.isin("A", "B", "C"), F.lit("ABC"))
            .when(x.isin("D", "E"), F.lit("DE"))
            .when(x.isin("F", "G"), F.lit("FG"))
            .otherwise(F.lit("M")))


def deck_or_missing(cabin: str | Column) -> Column:
    """First character of the cabin, or 'M' when it is null or empty."""
    c = _c(cabin)
    return F.when(c.isNull() | (c == ""), F.lit("M")).otherwise(F.substring(c, 1, 1))


def is_woman_or_boy(sex: str | Column, honorific: str | Column) -> Column:
    """1 for a female passenger or a 'Master', else 0."""
    return F.when((_c(sex) == "female") | (F.coalesce(_c(honorific) == "Master", F.lit(False))), 1) \
        .otherwise(0).cast("bigint")


def is_married(honorific: str | Column) -> Column:
    """1 when the honorific is 'Mrs', else 0 (null gives 0)."""
    return F.when(F.coalesce(_c(honorific) == "Mrs", F.lit(False)), 1).otherwise(0).cast("bigint")
