"""Shared SQL fragments for the DuckDB statements that state what jobs return.

Tables are views named after the parquet tables.  ``TRAIN`` and ``TEST``
keep one row per passenger with NaN read as null; ``BOTH`` stacks them with
an ``origin`` tag.
"""

from __future__ import annotations

_NAN_NULL = ("CASE WHEN isnan(age) THEN NULL ELSE age END AS age, "
             "CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare")

TRAIN = (f"(SELECT * REPLACE ({_NAN_NULL}) FROM train_passengers "
         "QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)")
TEST = (f"(SELECT * REPLACE ({_NAN_NULL}) FROM test_passengers "
        "QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)")
TRAIN_RAW = "(SELECT * FROM train_passengers QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)"
TEST_RAW = "(SELECT * FROM test_passengers QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)"
BOTH = (f"(SELECT *, 'train' AS origin FROM {TRAIN} "
        f"UNION ALL BY NAME SELECT *, 'test' AS origin FROM {TEST})")


def uniform(seed: str, id_sql: str = "passenger_id") -> str:
    """u(seed, id): first 13 hex digits of md5('seed:id') over 2^52."""
    return (f"(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({id_sql} AS VARCHAR)), 1, 13))"
            f"::BIGINT / 4503599627370496.0)")


def honorific(name: str = "name") -> str:
    return (f"CASE WHEN strpos({name}, ', ') > 0 THEN "
            f"split_part(substr({name}, strpos({name}, ', ') + 2), '. ', 1) END")


def last_name(name: str = "name") -> str:
    return f"split_part({name}, ', ', 1)"


def pattern_title(name: str = "name") -> str:
    return f"nullif(regexp_extract({name}, ',\\s(\\w+)', 1), '')"


def pattern_surname(name: str = "name") -> str:
    return f"CASE WHEN strpos({name}, ',') > 0 THEN regexp_extract({name}, '^(.*),', 1) END"


def title_class_2(name: str = "name") -> str:
    t = pattern_title(name)
    return (f"CASE WHEN {t} IN ('Capt', 'Don', 'Major', 'Col', 'Rev', 'Dr', 'Sir', 'Mr', 'Jonkheer') "
            f"THEN 'man' WHEN {t} = 'Master' THEN 'boy' ELSE 'woman' END")


def woman_or_boy(sex: str = "sex", name: str = "name") -> str:
    return f"CASE WHEN {sex} = 'female' OR coalesce({honorific(name)} = 'Master', false) THEN 1 ELSE 0 END"
