"""Title classes: three maps from a title to a coarse passenger class.

* ``woman_boy_man_by_honorific``: the honorific-based map.  Listed female
  titles give 'woman', Master gives 'boy', everything else 'man'.
* ``woman_boy_man_by_title``: the pattern-title map.  Listed male titles give
  'man', Master gives 'boy', everything else (null included) 'woman'.
* ``merged_title_group``: merges female titles and rank titles into two
  groups and leaves other titles as they are.

Matching is exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorifics read as 'woman' by the honorific-based map.
HONORIFIC_WOMAN_TITLES = ["Miss", "Mrs", "Lady", "Mlle", "the Countess"]

# Pattern titles read as 'man' by the pattern-title map.
PATTERN_MAN_TITLES = ["Capt", "Don", "Major", "Col", "Rev", "Dr", "Sir", "Mr", "Jonkheer"]

BOY_TITLE = "Master"

# Female titles merged into one group by the merged map.
MERGED_FEMALE_TITLES = ["Miss", "Mrs", "Ms", "Mlle", "Lady", "Mme", "the Countess", "Dona"]
MERGED_FEMALE_GROUP = "Miss/Mrs/Ms"

# Rank, military, noble and clergy titles merged into one group by the merged map.
MERGED_RANK_TITLES = ["Dr", "Col", "Major", "Jonkheer", "Capt", "Sir", "Don", "Rev"]
MERGED_RANK_GROUP = "Dr/Military/Noble/Clergy"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def woman_boy_man_by_honorific(honorific: str | Column) -> Column:
    h = _c(honorific)
    return (F.when(h.isin(HONORIFIC_WOMAN_TITLES), F.lit("woman"))
            .when(h == BOY_TITLE, F.lit("boy"))
            .otherwise(F.lit("man")))


def woman_boy_man_by_title(title: str | Column) -> Column:
    t = _c(title)
    return (F.when(t.isin(PATTERN_MAN_TITLES), F.lit("man"))
            .when(t == BOY_TITLE, F.lit("boy"))
            .otherwise(F.lit("woman")))


def merged_title_group(honorific: str | Column) -> Column:
    h = _c(honorific)
    return (F.when(h.isin(MERGED_FEMALE_TITLES), F.lit(MERGED_FEMALE_GROUP))
            .when(h.isin(MERGED_RANK_TITLES), F.lit(MERGED_RANK_GROUP))
            .otherwise(h))
