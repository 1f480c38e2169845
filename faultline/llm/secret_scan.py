"""Secrets in texts, told apart by who holds them.

Patterns find assigned credentials, access keys and long hex strings; other
long strings of letters and digits are weaker candidates.  Every candidate
value is counted over the whole corpus by distinct repositories and owners: a
value that many owners share, or that stands in very many repositories, is a
copied example; another one looks live.  Pattern findings are always reported;
weaker candidates only where their value looks live.

Null texts are empty.  Positions count code points, ends are exclusive.  Rows
that share an id and a text get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import row_digest, sha256_of_list, staged

#: Kinds in the order of their reports: pattern and the group that holds the value.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "owned": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 100

_KINDS = list(PATTERNS)


def _findings(text: Column, kind: str) -> Column:
    """Array of (start, kind, end, value) of a pattern's matches, in text order."""
    pattern, group, least = PATTERNS[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(_KINDS.index(kind)).alias("kind"),
                                 end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"),
                        F.when(F.length(part["value"]) >= least, F.concat(done["found"], found))
                        .otherwise(done["found"]).alias("found"))

    folded = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), folded).otherwise(none)


def _listed(spans: Column) -> Column:
    """The spans as kind:start:end, by start and then kind."""
    kinds = F.array(*[F.lit(kind) for kind in _KINDS])
    return F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string")))


def scan_secrets(docs: DataFrame, id_col: str, text_col: str, repository_col: str,
                 owner_col: str, example_owners: int = EXAMPLE_OWNERS,
                 example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``.

    Returns the id, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (digest of the listed pattern findings), ``spans`` (all
    findings), ``n_live`` and ``n_examples`` (findings by the spread of their
    value over owners and repositories), ``n_repositories`` (the widest spread of
    its values), ``row_digest`` and ``places`` (start and end of all findings).
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), row_digest(id_col, text_col).alias("row"),
                        F.col(repository_col).cast("string").alias("repository"),
                        F.col(owner_col).cast("string").alias("owner"),
                        F.concat(*[_findings(text, kind) for kind in _KINDS[:3]]).alias("base"),
                        _findings(text, "owned").alias("weak"))
    weak = F.filter("weak", lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")
                    & ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    found = staged(found.withColumn("weak", weak), "findings")

    values = (found.select("row", "repository", "owner", F.explode(F.concat("base", "weak")).alias("at"))
              .select("row", "repository", "owner", F.xxhash64("at.value").alias("value"),
                      F.struct("at.start", "at.kind", "at.end").alias("at")))
    spread = (values.select("value", "repository", "owner").distinct()
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"),
                                    F.sum("repositories").alias("repositories")))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    extra = (values.join(spread, "value").groupBy("row")
             .agg(F.max("repositories").alias("repositories"), F.collect_set(F.when(live, F.col("at"))).alias("live"),
                  F.collect_set(F.when(~live, F.col("at"))).alias("copied")))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    base = F.transform("base", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    weakest = _KINDS.index("owned")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == _KINDS.index(kind))).cast("long")
    return (found.join(extra, "row", "left")
            .withColumn("live", F.coalesce("live", none))
            .select(F.col("id").alias(id_col), *[count(kind).alias(f"n_{kind}") for kind in _KINDS[:3]],
                    sha256_of_list(_listed(base)).alias("base_sha256"),
                    F.concat_ws(",", _listed(F.concat(base, F.filter(
                        "live", lambda x: x["kind"] == weakest)))).alias("spans"),
                    F.size("live").cast("long").alias("n_live"),
                    F.size(F.filter(F.coalesce("copied", none), lambda x: x["kind"] != weakest))
                    .cast("long").alias("n_examples"),
                    F.coalesce("repositories", F.lit(0)).alias("n_repositories"), F.col("row").alias("row_digest"),
                    F.array_sort(F.transform(F.concat(base, F.filter("live", lambda x: x["kind"] == weakest)),
                                             lambda x: F.struct(x["start"], x["end"]))).alias("places")))


def redact_secrets(docs: DataFrame, found: DataFrame, id_col: str, text_col: str,
                   mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding of ``scan_secrets`` replaced by a mask."""
    # The row travels as one column, so that its names cannot clash with those of the findings.
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_digest(id_col, text_col).alias("row_digest"))
    places = found.where(F.size("places") > 0).select("row_digest", "places").dropDuplicates(["row_digest"])
    text = F.col("row")[text_col]

    def step(done: Column, place: Column) -> Column:
        new = place["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, place["start"] - done["at"])
        return F.struct(F.greatest(done["at"], place["end"]).alias("at"),
                        F.when(new, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"))

    folded = F.aggregate("places", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = rows.join(places, "row_digest", "left")
    return joined.select(*[F.when(F.col("places").isNull(), text).otherwise(folded).alias(name)
                           if name == text_col else F.col("row")[name].alias(name) for name in docs.columns])
