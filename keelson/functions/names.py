"""Parsing of passenger names written ``Surname, Title. Given (Other) "Nick"``.

Two conventions coexist.  The *literal* one splits on the separators ', '
and '. ' exactly, with no trimming or case folding.  The *pattern* one takes
the title as the first word that follows a comma and one white-space
character, and the surname as all text before the last comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def last_name(name: str | Column) -> Column:
    """Text before the first ', '; the whole name when it has none."""
    return F.substring_index(_c(name), ", ", 1)


def honorific(name: str | Column) -> Column:
    """Text after the first ', ' up to the next '. ' (or the whole rest).

    Null when the name has no ', '.
    """
    n = _c(name)
    pos = F.instr(n, ", ")
    rest = n.substr(pos + 2, F.length(n))
    return F.when(pos > 0, F.substring_index(rest, ". ", 1))


def pattern_title(name: str | Column) -> Column:
    """First ASCII word run after a comma and exactly one white-space character."""
    t = F.regexp_extract(_c(name), r",\s(\w+)", 1)
    return F.nullif(t, F.lit(""))


def pattern_surname(name: str | Column) -> Column:
    """All text before the last comma; null without a comma."""
    n = _c(name)
    return F.when(F.instr(n, ",") > 0, n.substr(F.lit(1), F.length(n) - F.length(F.substring_index(n, ",", -1)) - 1))


def family_key(name: str | Column) -> Column:
    """Surname before brackets and comma, ASCII punctuation removed, trimmed.

    Text before the first '(' (all if none), then before the first ',' (all
    if none); every ASCII punctuation character is removed and leading and
    trailing white space trimmed.  Accents, inner spaces and case are kept.
    """
    head = F.substring_index(F.substring_index(_c(name), "(", 1), ",", 1)
    no_punct = F.regexp_replace(head, r"\p{Punct}", "")
    return F.regexp_replace(no_punct, r"^\s+|\s+$", "")
