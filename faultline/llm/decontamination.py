"""Benchmark passages in training texts, by a positional inverted index.

The index holds postings (text, position) of benchmark terms.  A phrase is
looked up from its two rarest terms: their postings, shifted by the terms'
places in the item, meet on the same offset wherever the phrase may stand.  An
item of which some words may differ is looked up from two terms more than that,
so that two of them are left at any offset where most words stand in place.  The
postings of the item's other terms are then intersected at those offsets only.
Frequent terms are never looked up first, so their long lists stay unread.

Words are runs of digits, ASCII letters and characters beyond ASCII, with A to
Z lower-cased.  Null and empty texts have no words.  An item of fewer words than
the window is one window.  Rows that share an id and a text get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.staging import row_digest, sha256_of_list, staged

WINDOW_WORDS = 10
NEAR_SHARE = 0.8

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pieces(text_col: str) -> Column:
    """The words of a text; an empty piece may stand first and last."""
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.split(text, _BREAKS, -1)


def postings(rows: DataFrame, text_col: str, key: str) -> DataFrame:
    """Rows (key, term, at): every word of every text with its position."""
    return (rows.select(key, _pieces(text_col).alias("pieces"))
            .select(key, F.when(F.get("pieces", F.lit(0)) == "", 1).otherwise(0).alias("skip"),
                    F.posexplode("pieces").alias("place", "term"))
            .where("term <> ''").select(key, "term", (F.col("place") - F.col("skip")).alias("at")))


def _rarest_terms(items: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Rows (term, item, spot): the rarest terms of each item and the two rarest of each window.

    An item has two more of them than words that may be missing from a near match.
    """
    missing = F.col("words") - F.ceil(NEAR_SHARE * F.col("words"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("spot") - window + 1),
                        F.least(F.col("spot"), F.greatest(F.lit(0), F.col("words") - window)))
    order = Window.partitionBy("item", "start").orderBy("frequency", "spot")
    return (items.join(terms, "term", "left").fillna(0, ["frequency"])
            .withColumn("near", F.row_number().over(Window.partitionBy("item").orderBy("frequency", "spot"))
                        <= missing + 2)
            .withColumn("start", F.explode(starts))
            .withColumn("rank", F.row_number().over(order)).where("near or rank <= 2")
            .select("term", "item", "spot", F.least("words", F.lit(2)).alias("needed")).distinct())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs`` with the words that stand in benchmark windows.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` and ``items_sha256`` (the items whose windows occur),
    ``contaminated``, ``n_near`` (items of which most words stand in place at one
    offset, whole windows or not) and ``row_digest``.
    """
    rows = docs.select(F.col(id_col).alias("id"), row_digest(id_col, text_col).alias("row"),
                       F.col(text_col).alias("text"))
    tests = benchmark.select(F.col(item_id_col).cast("string").alias("item_id"),
                             row_digest(item_id_col, item_text_col).alias("item"),
                             F.col(item_text_col).alias("text")).dropDuplicates(["item"])
    items = postings(tests, "text", "item").withColumnRenamed("at", "spot")
    items = staged(items.join(items.groupBy("item").agg(F.count("*").alias("words")), "item"), "items")

    held = postings(rows, "text", "row")
    frequency = (held.join(items.select("term").distinct(), "term").groupBy("term")
                 .agg(F.count("*").alias("frequency")))
    seeds = staged(_rarest_terms(items, frequency, window), "seeds")
    offsets = staged(held.join(seeds, "term")
                     .select("row", "item", (F.col("at") - F.col("spot")).alias("offset"), "spot", "needed")
                     .groupBy("row", "item", "offset")
                     .agg(F.min("spot").alias("low"), F.max("spot").alias("high"), F.max("needed").alias("needed"))
                     .where("needed = 1 or low < high").select("row", "item", "offset"), "offsets")

    texts = rows.select("row", "text").join(offsets.select("row").distinct(), "row").dropDuplicates(["row"])
    placed = (offsets.join(items, "item")
              .select("row", "item", "offset", "spot", "words", "term",
                      (F.col("offset") + F.col("spot")).alias("at"))
              .join(postings(texts, "text", "row"), ["row", "at", "term"]))
    line = Window.partitionBy("row", "item", "offset").orderBy("spot")
    runs = (placed.withColumn("run", F.col("spot") - F.row_number().over(line))
            .groupBy("row", "item", "offset", "run", "words")
            .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.count("*").alias("n")))
    runs = staged(runs.join(tests.select("item", "item_id"), "item"), "runs")
    whole = runs.where(F.col("n") >= F.least("words", F.lit(window)))
    words = (whole.select("row", F.explode(F.sequence("low", "high")).alias("at")).distinct()
             .groupBy("row").agg(F.count("*").alias("n_hit")))
    hits = whole.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    near = (runs.groupBy("row", "item", "offset", "words").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= NEAR_SHARE * F.col("words"))
            .groupBy("row").agg(F.count_distinct("item").alias("n_near")))

    pieces = _pieces("text")
    empty = lambda at: F.when(F.element_at(pieces, at) == "", 1).otherwise(0)
    none = F.expr("cast(array() as array<string>)")
    counted = rows.select("id", "row", F.greatest(F.size(pieces) - empty(1) - empty(-1), F.lit(0))
                          .cast("long").alias("n_words"))
    found = words.join(hits, "row").join(near, "row", "full")
    return (counted.join(found, "row", "left").withColumn("items", F.coalesce("items", none))
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    sha256_of_list(F.col("items")).alias("items_sha256"),
                    (F.size("items") > 0).alias("contaminated"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("row").alias("row_digest")))
