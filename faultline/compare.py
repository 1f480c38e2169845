"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Used by the test suite and by anyone checking a job against its SQL
statement: both sides are brought to plain Python values (timestamps as
naive UTC, decimals exact, doubles with a relative tolerance) and compared
as multisets of rows, or in order when the SQL orders its rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame

TABLES = ("equipment_feed", "sensor_map", "failure_log")


def duckdb_rows(folder: str, query: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        result = con.execute(query)
        columns = [d[0] for d in result.description]
        return columns, result.fetchall()
    finally:
        con.close()


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(v) for v in row) for row in df.collect()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def diff(spark_result: tuple[list[str], list[tuple]], duck_result: tuple[list[str], list[tuple]],
         ordered: bool = False, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the two results agree."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: spark {s_cols} duckdb {d_cols}")
        return problems
    d_rows = [tuple(_plain(v) for v in row) for row in d_rows]
    if ordered:
        for i, (a, b) in enumerate(zip(s_rows, d_rows)):
            if a != b:
                problems.append(f"row {i}: spark {a} duckdb {b}")
                if len(problems) >= limit:
                    break
        if len(s_rows) != len(d_rows):
            problems.append(f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}")
        return problems
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    only_s = list((s_count - d_count).elements())
    only_d = list((d_count - s_count).elements())
    if only_s or only_d:
        problems.append(f"rows: spark {len(s_rows)} duckdb {len(d_rows)}; "
                        f"only in spark {len(only_s)}, only in duckdb {len(only_d)}")
        for row in sorted(only_s, key=_key)[:limit]:
            problems.append(f"  spark only: {row}")
        for row in sorted(only_d, key=_key)[:limit]:
            problems.append(f"  duckdb only: {row}")
    return problems
