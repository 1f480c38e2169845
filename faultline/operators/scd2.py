"""Type-2 slowly changing dimension of equipment.

A version row carries ``equipment_sk`` (MD5 of the id and its start time),
the business key ``equipment_id`` as text, ``name``, ``group_name``,
``updated_at_dt``, the ``current`` flag and the half-open interval
``[valid_from, valid_to)``; an open version ends at 2099-01-01 12:00:00.

Two ways to build it:

* Incrementally, one delivery at a time (:func:`change_set` then
  :func:`apply_changes`): the load path, an upsert on ``equipment_sk``.
* In closed form over all deliveries (:func:`replay_deliveries`): a delivery
  opens a version for an id exactly when its newest row is newer than every
  earlier delivery's newest row for that id, so the whole history is a
  grouped aggregate plus two window passes per id.  No driver-side loop over
  deliveries and no lineage that grows with their number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.keys import open_valid_to, surrogate_key
from faultline.schemas import DIM_COLUMNS, DIM_EQUIPMENT

CHANGE_NEW_KEY = "new_key"
CHANGE_NEW_VERSION = "new_version"
CHANGE_CLOSED = "closed"


def _version(equipment_id: Column, name: Column, group_name: Column, start: Column) -> list[Column]:
    """Columns of a new open version starting at ``start``."""
    return [
        surrogate_key(equipment_id, start).alias("equipment_sk"),
        equipment_id.alias("equipment_id"),
        name.alias("name"),
        group_name.alias("group_name"),
        start.alias("updated_at_dt"),
        F.lit(True).alias("current"),
        start.alias("valid_from"),
        open_valid_to().alias("valid_to"),
    ]


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_EQUIPMENT)


def current_versions(dimension: DataFrame) -> DataFrame:
    """The open version of each key."""
    return dimension.where(F.col("current"))


def open_after_load(dimension: DataFrame, load: Column) -> DataFrame:
    """The versions that were open once ``load`` had run, whatever later loads did.

    ``dimension`` is the stored one: its versions carry ``opened_in`` and
    ``replaced_in``, the loads that opened and replaced them.
    """
    return dimension.where((F.col("opened_in") <= load)
                           & (F.col("replaced_in").isNull() | (load < F.col("replaced_in"))))


def incoming_rows(batch: DataFrame) -> DataFrame:
    """Reduce a conformed delivery to one incoming row per id.

    ``batch`` has ``equipment_id`` (text), ``name``, ``group_name`` and
    ``updated_at_dt``.  Rows without id are ignored; per id the row with the
    greatest ``updated_at_dt`` wins.  If an id still has two different rows at
    that time the batch is contradictory and the job fails when it runs.
    """
    newest = Window.partitionBy("equipment_id")
    # Exact copies collapse map-side first, so an id repeated many times in a
    # delivery reaches the per-id window as a handful of distinct rows.
    top = (batch.where(F.col("equipment_id").isNotNull())
           .select("equipment_id", "name", "group_name", "updated_at_dt")
           .distinct()
           .withColumn("newest", F.max("updated_at_dt").over(newest))
           .where(F.col("updated_at_dt") == F.col("newest")))
    reduced = top.groupBy("equipment_id").agg(
        F.max(F.struct("name", "group_name", "updated_at_dt")).alias("row"),
        F.count_distinct(F.struct("name", "group_name")).alias("variants"),
    )
    checked_id = F.when(
        F.col("variants") > 1,
        F.raise_error(F.concat(F.lit("equipment batch repeats id "), F.col("equipment_id"),
                               F.lit(" with different rows at its newest time"))),
    ).otherwise(F.col("equipment_id"))
    return reduced.select(
        checked_id.alias("equipment_id"),
        F.col("row.name").alias("name"),
        F.col("row.group_name").alias("group_name"),
        F.col("row.updated_at_dt").alias("updated_at_dt"),
    )


def change_set(incoming: DataFrame, dimension: DataFrame,
               compare: tuple[str, ...] = (), load: Column | None = None) -> DataFrame:
    """The changes one delivery makes: new keys, new versions, closed versions.

    ``incoming`` is the output of :func:`incoming_rows`.  One left join of the
    incoming rows to the open versions yields all three kinds:

    * no open version: a new open version (``new_key``);
    * open version strictly older than the incoming row: the incoming row as a
      new open version (``new_version``) and the old one closed at the incoming
      time (``closed``);
    * otherwise (stale or replayed): nothing.

    ``compare`` optionally names attributes of which at least one must differ
    (NULL-safe) for a newer row to open a version; by default any newer row does.  The result
    has the dimension columns plus ``change``.  With ``load`` (a date), for the
    stored dimension, it also has ``opened_in`` and ``replaced_in``.
    """
    inc = incoming.alias("inc")
    cur = current_versions(dimension).alias("cur")
    joined = inc.join(cur, F.col("inc.equipment_id") == F.col("cur.equipment_id"), "left")

    newer = F.col("cur.updated_at_dt") < F.col("inc.updated_at_dt")
    if compare:
        changed = F.lit(False)
        for name in compare:
            changed = changed | ~F.col(f"inc.{name}").eqNullSafe(F.col(f"cur.{name}"))
        newer = newer & changed
    has_open = F.col("cur.equipment_id").isNotNull()

    loads = [] if load is None else [
        (load.alias("opened_in"), F.lit(None).cast("date").alias("replaced_in")),
        (F.col("cur.opened_in").alias("opened_in"), load.alias("replaced_in"))]
    opened = F.struct(*_version(F.col("inc.equipment_id"), F.col("inc.name"),
                                F.col("inc.group_name"), F.col("inc.updated_at_dt")), *(loads[0] if loads else ()))
    closed = F.struct(
        F.col("cur.equipment_sk").alias("equipment_sk"),
        F.col("cur.equipment_id").alias("equipment_id"),
        F.col("cur.name").alias("name"),
        F.col("cur.group_name").alias("group_name"),
        F.col("inc.updated_at_dt").alias("updated_at_dt"),
        F.lit(False).alias("current"),
        F.col("cur.valid_from").alias("valid_from"),
        F.col("inc.updated_at_dt").alias("valid_to"),
        *(loads[1] if loads else ()),
    )
    changes = (F.when(~has_open, F.array(_tagged(opened, CHANGE_NEW_KEY)))
               .when(newer, F.array(_tagged(opened, CHANGE_NEW_VERSION),
                                    _tagged(closed, CHANGE_CLOSED)))
               .otherwise(F.array()))
    return (joined.select(F.explode(changes).alias("c"))
            .select("c.row.*", "c.change"))


def _tagged(row: Column, kind: str) -> Column:
    return F.struct(row.alias("row"), F.lit(kind).alias("change"))


def changes_of_kind(changes: DataFrame, kind: str) -> DataFrame:
    return changes.where(F.col("change") == kind).select(*DIM_COLUMNS)


def upsert_versions(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the dimension on ``equipment_sk``.

    Matched versions take the change's values, new versions are inserted and
    all other versions stay.
    """
    changed = changes.select(*DIM_COLUMNS)
    kept = dimension.select(*DIM_COLUMNS).join(
        changed.select("equipment_sk"), "equipment_sk", "left_anti")
    return kept.unionByName(changed)


def apply_delivery(dimension: DataFrame, conformed_batch: DataFrame,
                   compare: tuple[str, ...] = ()) -> DataFrame:
    """The whole dimension after one delivery, history kept."""
    return upsert_versions(dimension, change_set(incoming_rows(conformed_batch), dimension, compare))


def _newest_per_delivery(conformed: DataFrame) -> DataFrame:
    """Per (id, delivery): the newest row, as the delivery's incoming row.

    Two different rows of one id at its newest time make the job fail when it runs.
    """
    other = F.min(F.struct(-F.unix_micros("updated_at_dt"), "name", "group_name"))
    same = (F.col("top.name").eqNullSafe(F.col("other.name"))
            & F.col("top.group_name").eqNullSafe(F.col("other.group_name")))
    checked_id = F.when(same | F.col("top.updated_at_dt").isNull(), F.col("equipment_id")).otherwise(
        F.raise_error(F.concat(F.lit("equipment delivery repeats id "), F.col("equipment_id"),
                               F.lit(" with different rows at its newest time"))))
    return (conformed.where(F.col("equipment_id").isNotNull())
            .groupBy("equipment_id", "delivery")
            .agg(F.max(F.struct("updated_at_dt", "name", "group_name")).alias("top"), other.alias("other"))
            .select(checked_id.alias("equipment_id"), "delivery",
                    F.col("top.updated_at_dt").alias("ts"),
                    F.col("top.name").alias("name"),
                    F.col("top.group_name").alias("group_name")))


def _versions_from_starts(starts: DataFrame, keep_deliveries: bool = False) -> DataFrame:
    """Turn (equipment_id, delivery, ts, name, group_name) version starts into rows.

    With ``keep_deliveries`` the rows also carry ``opened_in``, the delivery
    that opened the version, and ``replaced_in``, the one that closed it.
    """
    by_id = Window.partitionBy("equipment_id").orderBy("delivery")
    with_next = (starts.withColumn("next_start", F.lead("ts").over(by_id))
                 .withColumn("next_delivery", F.lead("delivery").over(by_id)))
    is_open = F.col("next_start").isNull()
    extra = [F.col("delivery").alias("opened_in"),
             F.col("next_delivery").alias("replaced_in")] if keep_deliveries else []
    return with_next.select(
        surrogate_key(F.col("equipment_id"), F.col("ts")).alias("equipment_sk"),
        "equipment_id", "name", "group_name",
        F.coalesce("next_start", "ts").alias("updated_at_dt"),
        is_open.alias("current"),
        F.col("ts").alias("valid_from"),
        F.when(is_open, open_valid_to()).otherwise(F.col("next_start")).alias("valid_to"),
        *extra,
    )


def replay_deliveries(conformed: DataFrame, up_to: str | dt.date | None = None,
                      before: str | dt.date | None = None,
                      keep_deliveries: bool = False) -> DataFrame:
    """The dimension after applying every delivery in date order from empty.

    ``conformed`` has ``equipment_id`` (text), ``name``, ``group_name``,
    ``updated_at_dt`` and ``delivery``.  ``up_to`` / ``before`` restrict the
    deliveries applied (inclusive / exclusive bound).
    """
    rows = conformed
    if up_to is not None:
        rows = rows.where(F.col("delivery") <= F.lit(_date(up_to)))
    if before is not None:
        rows = rows.where(F.col("delivery") < F.lit(_date(before)))
    per_delivery = _newest_per_delivery(rows)
    earlier = (Window.partitionBy("equipment_id").orderBy("delivery")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (per_delivery.withColumn("prior_newest", F.max("ts").over(earlier))
              .where(F.col("prior_newest").isNull() | (F.col("ts") > F.col("prior_newest")))
              .drop("prior_newest"))
    return _versions_from_starts(starts, keep_deliveries)


def continue_replay(opened: DataFrame, conformed: DataFrame) -> DataFrame:
    """Versions that applying later deliveries to a stored dimension touches.

    ``opened`` holds the versions open before the first of the deliveries (see
    :func:`open_after_load`).  Each enters the closed-form replay as its id's
    first step, so it is either kept open or closed by the first newer delivery,
    and its surrogate key (from the id and its start) comes out unchanged.
    Returns these versions and all new ones, with ``opened_in`` and ``replaced_in``.
    """
    first = opened.select("equipment_id", "name", "group_name", F.col("valid_from").alias("updated_at_dt"),
                          F.col("opened_in").alias("delivery"))
    steps = conformed.select("equipment_id", "name", "group_name", "updated_at_dt", "delivery")
    return replay_deliveries(first.unionByName(steps), keep_deliveries=True)


# A delivery's newest row opens a version only when it is newer than the open
# version and its name or group differs from it (NULL-safe).  The open version
# does not move when a row is skipped, so this is a fold over each id's
# deliveries; after one row per (id, delivery) an id has at most as many
# elements as there are deliveries.
_CHANGED_ONLY_FOLD = """
aggregate(
  array_sort(steps),
  named_struct('ts', CAST(NULL AS TIMESTAMP), 'name', CAST(NULL AS STRING),
               'group_name', CAST(NULL AS STRING), 'starts',
               CAST(array() AS ARRAY<STRUCT<delivery: DATE, ts: TIMESTAMP,
                                            name: STRING, group_name: STRING>>)),
  (state, x) -> CASE
    WHEN state.ts IS NULL
      OR (x.ts > state.ts AND NOT (x.name <=> state.name AND x.group_name <=> state.group_name))
    THEN named_struct('ts', x.ts, 'name', x.name, 'group_name', x.group_name,
                      'starts', concat(state.starts, array(x)))
    ELSE state
  END,
  state -> state.starts)
"""


def replay_changed_only(conformed: DataFrame, up_to: str | dt.date | None = None) -> DataFrame:
    """Like :func:`replay_deliveries`, but a newer row opens a version only if
    its name or group differs from the open version's."""
    rows = conformed
    if up_to is not None:
        rows = rows.where(F.col("delivery") <= F.lit(_date(up_to)))
    steps = (_newest_per_delivery(rows)
             .groupBy("equipment_id")
             .agg(F.collect_list(F.struct("delivery", "ts", "name", "group_name")).alias("steps")))
    starts = (steps.select("equipment_id", F.explode(F.expr(_CHANGED_ONLY_FOLD)).alias("s"))
              .select("equipment_id", "s.delivery", "s.ts", "s.name", "s.group_name"))
    return _versions_from_starts(starts)


def current_from_feed(conformed: DataFrame, up_to: str | dt.date | None = None) -> DataFrame:
    """Open versions only: per id the row with the greatest update time.

    Equal to ``current_versions(replay_deliveries(...))`` but a single
    aggregate, because the open version is always built from the newest row.
    """
    rows = conformed.where(F.col("equipment_id").isNotNull())
    if up_to is not None:
        rows = rows.where(F.col("delivery") <= F.lit(_date(up_to)))
    top = rows.groupBy("equipment_id").agg(
        F.max(F.struct("updated_at_dt", "name", "group_name")).alias("top"))
    return top.select(*_version(F.col("equipment_id"), F.col("top.name"),
                                F.col("top.group_name"), F.col("top.updated_at_dt")))


def as_of(dimension: DataFrame, instant: Column) -> DataFrame:
    """The version of each key valid at ``instant``."""
    return dimension.where((F.col("valid_from") <= instant) & (instant < F.col("valid_to")))


def check_history(dimension: DataFrame) -> DataFrame:
    """Per id: versions, open versions, first start, interval breaks, duplicate keys."""
    shared_key = F.count(F.lit(1)).over(Window.partitionBy("equipment_sk")) > 1
    by_start = Window.partitionBy("equipment_id").orderBy("valid_from", "valid_to")
    flagged = (dimension
               .withColumn("duplicate_key", shared_key)
               .withColumn("previous_end", F.lag("valid_to").over(by_start))
               .withColumn("row_no", F.row_number().over(by_start)))
    is_break = (F.col("row_no") > 1) & ~F.col("previous_end").eqNullSafe(F.col("valid_from"))
    return flagged.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("current"), 1)).alias("open_versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.count(F.when(is_break, 1)).alias("breaks"),
        F.count(F.when(F.col("duplicate_key"), 1)).alias("duplicate_keys"),
    )


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def group_moves(dimension: DataFrame) -> DataFrame:
    """Each change of group between consecutive versions of an id.

    One row per move: the id, the group it left and joined (NULL-safe
    comparison, so gaining or losing a group counts), and the start of the
    version that carries the new group.
    """
    by_start = Window.partitionBy("equipment_id").orderBy("valid_from")
    with_previous = (dimension
                     .withColumn("from_group", F.lag("group_name").over(by_start))
                     .withColumn("position", F.row_number().over(by_start)))
    moved = (F.col("position") > 1) & ~F.col("from_group").eqNullSafe(F.col("group_name"))
    return with_previous.where(moved).select(
        "equipment_id", "from_group", F.col("group_name").alias("to_group"),
        F.col("valid_from").alias("moved_at"))
