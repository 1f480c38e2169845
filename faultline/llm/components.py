"""Connected components of a link table, by alternating large and small stars.

Every round links each vertex's neighbours to the smallest one it knows, until
each component is one star around its smallest vertex.  A round is two
aggregates and two joins on vertex ids; no vertex's neighbours are ever
gathered in one row, and only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    below = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (vertex, component) of all vertices that have a link.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; either
    order, repeats and self links are fine.  ``component`` is the smallest
    vertex that can be reached.  Vertices without links to others are absent.
    """
    links = staged(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")) \
                .unionByName(links.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
                             .distinct())
        seen = state
        links = staged(_small_star(_large_star(links).distinct()).distinct(), "links")
