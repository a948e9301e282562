"""Skew-aware lookup joins.

Group statistics are computed once per key and joined back to the rows.  A
few keys can hold a large share of the rows (a 'noGroup' bucket, a group
ticket, missing values), and a plain shuffle join would send all of them to
one task.  ``lookup_join`` salts such hot keys: their rows are spread over
``salt_buckets`` partitions and the few matching lookup rows are replicated
once per bucket.  Hot keys are the caller's known sentinel values, null
keys, and keys whose row count reaches a fixed share of all rows.  That
last set holds at most ``1 / hot_share`` keys, so it is safe to collect; it
is identified by a hash of the key columns so that it works for any number
of keys.  Fitted stages find their hot keys once at fit time, so their
transforms stay lazy.  Whether the lookup itself is broadcast is left to
adaptive execution, which decides from its measured size at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
HOT_SHARE = 0.001


def _default_buckets(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_hash(keys: list[str]) -> Column:
    return F.xxhash64(*[F.col(k) for k in keys])


def hot_key_hashes(lookup: DataFrame, keys: str | list[str], count_col: str,
                   hot_share: float = HOT_SHARE) -> list[int]:
    """Hashes of the keys whose row count reaches ``hot_share`` of all rows.

    At most ``1 / hot_share`` keys can qualify, which bounds what is collected.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    # The threshold is an uncorrelated scalar subquery, so total and hot keys
    # come from one query and the lookup's exchange is shared between them.
    threshold = lookup.select((F.sum(count_col) * F.lit(hot_share)).alias("t")).scalar()
    rows = (lookup.where((F.col(count_col) > 0) & (F.col(count_col) >= threshold))
            .select(key_hash(ks).alias("h")).limit(int(1 / hot_share) + 1).collect())
    return [int(r["h"]) for r in rows]


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left",
                hot_values: list | tuple = (), hot_hashes: list | tuple = (),
                count_col: str | None = None, hot_share: float = HOT_SHARE,
                salt_buckets: int | None = None, null_safe: bool = False,
                spread_cols: list[str] | None = None) -> DataFrame:
    """Join per-key ``lookup`` rows onto ``df`` with hot keys salted.

    ``lookup`` holds one row per key.  Salted are: null keys, ``hot_values``
    (single key only), keys whose hash is in ``hot_hashes``, and, when
    ``count_col`` names a row-count column of the lookup, keys holding at
    least ``hot_share`` of all rows (found with a small action; fitted
    stages pass ``hot_hashes`` instead).  With ``null_safe`` a null key
    matches a null key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n_salt = salt_buckets or _default_buckets(df)
    hashes = list(hot_hashes)
    if count_col is not None:
        hashes += hot_key_hashes(lookup, keys, count_col, hot_share)
    is_hot = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys])
    if hot_values and len(keys) == 1:
        is_hot = is_hot | F.col(keys[0]).isin(list(hot_values))
    if hashes:
        is_hot = is_hot | key_hash(keys).isin(hashes)
    if spread_cols is None:
        spread_cols = ["passenger_id"] if "passenger_id" in df.columns else df.columns
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(n_salt)).cast("int")
    left = df.withColumn(SALT, F.when(is_hot, spread).otherwise(F.lit(0)))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(n_salt - 1))).otherwise(F.array(F.lit(0)))
    right = lookup.withColumn(SALT, F.explode(salts))
    if null_safe:
        renamed = {c: f"__r_{c}" for c in keys + [SALT]}
        right = right.withColumnsRenamed(renamed)
        cond = [F.col(c).eqNullSafe(F.col(renamed[c])) for c in keys] + \
               [F.col(SALT) == F.col(renamed[SALT])]
        out = left.join(right, reduce(lambda a, b: a & b, cond), how).drop(*renamed.values())
    else:
        out = left.join(right, keys + [SALT], how)
    return out.drop(SALT)
