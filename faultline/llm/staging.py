"""Intermediate tables of multi-step jobs.

A step that later steps read more than once, or that ends a round of an
iterative job, is written as Parquet under the shared folder of the session
(``spark.checkpoint.dir``) and read back.  That cuts the lineage, so a lost
executor costs only the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import fresh_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read back."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_digest(*columns: str) -> Column:
    """A 64-bit digest that tells rows apart where their ids are null or repeated.

    Rows equal in all the columns share it, and get the same result.
    """
    return F.xxhash64(*[F.col(name) for name in columns],
                      *[F.col(name).isNull() for name in columns])


def sha256_of_list(parts: Column) -> Column:
    """Lowercase hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.concat_ws(",", parts), 256)
