"""Type-2 dimension: hand-built deliveries, and the closed form against a
brute-force replay in plain Python and against the incremental load path."""

import datetime as dt
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultline.functions.keys import OPEN_VALID_TO
from faultline.operators import scd2
from faultline.schemas import DIM_COLUMNS
from faultline.sources import tables

OPEN_END = dt.datetime.fromisoformat(OPEN_VALID_TO)
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
T1, T2, T0 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 1)


def key(equipment_id, ts):
    text = ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}".rstrip("0")
                                               if ts.microsecond else "")
    return hashlib.md5(f"{equipment_id}{text}".encode()).hexdigest()


def brute_force_replay(rows, changed_only=False):
    """Apply deliveries one by one, as the definition states."""
    versions, open_by_id = [], {}
    for delivery in sorted({r["delivery"] for r in rows}):
        newest = {}
        for r in rows:
            if r["delivery"] != delivery or r["equipment_id"] is None:
                continue
            best = newest.get(r["equipment_id"])
            candidate = (r["updated_at_dt"], r["name"] or "", r["group_name"] or "",
                         r["name"] is not None, r["group_name"] is not None)
            if best is None or candidate > best[0]:
                newest[r["equipment_id"]] = (candidate, r)
        for equipment_id, (_, r) in newest.items():
            current = open_by_id.get(equipment_id)
            ts = r["updated_at_dt"]
            if current is not None:
                if not current["updated_at_dt"] < ts:
                    continue
                if changed_only and (current["name"], current["group_name"]) == (
                        r["name"], r["group_name"]):
                    continue
                current.update(current=False, valid_to=ts, updated_at_dt=ts)
            version = dict(equipment_sk=key(equipment_id, ts), equipment_id=equipment_id,
                           name=r["name"], group_name=r["group_name"], updated_at_dt=ts,
                           current=True, valid_from=ts, valid_to=OPEN_END)
            versions.append(version)
            open_by_id[equipment_id] = version
    return sorted(tuple(v[c] for c in DIM_COLUMNS) for v in versions)


def rows_of(df):
    return sorted(tuple(r[c] for c in DIM_COLUMNS) for r in df.collect())


def feed_rows(spark, folder):
    feed = tables.conform_master(tables.read_equipment_feed(spark, folder))
    return feed, [r.asDict() for r in feed.collect()]


def test_replay_matches_brute_force(spark, sf_mid):
    feed, rows = feed_rows(spark, sf_mid)
    assert rows_of(scd2.replay_deliveries(feed)) == brute_force_replay(rows)


def test_changed_only_matches_brute_force(spark, sf_mid):
    feed, rows = feed_rows(spark, sf_mid)
    assert rows_of(scd2.replay_changed_only(feed)) == brute_force_replay(rows, changed_only=True)


def test_replay_on_odd_tables(spark, odd_dir):
    feed, rows = feed_rows(spark, odd_dir)
    assert rows_of(scd2.replay_deliveries(feed)) == brute_force_replay(rows)
    assert rows_of(scd2.replay_changed_only(feed)) == brute_force_replay(rows, changed_only=True)


def test_incremental_path_equals_closed_form(spark, sf_small):
    feed, _ = feed_rows(spark, sf_small)
    deliveries = [r.delivery for r in feed.select("delivery").distinct().orderBy("delivery").collect()]
    dimension = scd2.empty_dimension(spark)
    for delivery in deliveries:
        batch = feed.where(F.col("delivery") == F.lit(delivery))
        dimension = scd2.apply_delivery(dimension, batch).checkpoint()
        again = scd2.apply_delivery(dimension, batch)
        assert rows_of(again) == rows_of(dimension), "a replayed batch must change nothing"
    assert rows_of(dimension) == rows_of(scd2.replay_deliveries(feed))


def test_history_laws(spark, sf_mid):
    feed, _ = feed_rows(spark, sf_mid)
    checks = scd2.check_history(scd2.replay_deliveries(feed)).collect()
    assert checks and all(r.open_versions == 1 and r.breaks == 0 and r.duplicate_keys == 0
                          for r in checks)
    current = rows_of(scd2.current_from_feed(feed))
    assert current == rows_of(scd2.current_versions(scd2.replay_deliveries(feed)))


def batch_frame(spark, rows):
    return spark.createDataFrame(rows, "equipment_id string, name string, group_name string, "
                                       "updated_at_dt timestamp, delivery date")


def test_change_kinds_on_hand_built_delivery(spark):
    first = batch_frame(spark, [
        ("1", "a", "g1", T1, D1), ("2", "b", "g1", T1, D1), ("3", "c", "g1", T1, D1),
        ("4", "d", "g1", T1, D1), ("5", "e", "g1", T1, D1), ("6", "f", "g1", T1, D1)])
    second = batch_frame(spark, [
        ("0", "new", "g2", T2, D2),            # new key
        ("1", "a", "g2", T2, D2),              # changed
        ("3", "c", "g1", T2, D2),              # same attributes, newer
        ("4", "d-old", "g9", T0, D2),          # stale re-send
        ("5", "e", "g1", T1, D2),              # exact replay
        (None, "x", "g1", T2, D2),             # no id
        ("2", "b", "g1", T0, D2), ("2", "b2", "g3", T2, D2)])  # repeated id: newest wins
    stored = scd2.replay_deliveries(first)
    changes = scd2.change_set(scd2.incoming_rows(second), stored)
    kinds = sorted((r.change, r.equipment_id) for r in changes.collect())
    assert kinds == [("closed", "1"), ("closed", "2"), ("closed", "3"), ("new_key", "0"),
                     ("new_version", "1"), ("new_version", "2"), ("new_version", "3")]
    compared = scd2.change_set(scd2.incoming_rows(second), stored, compare=("name", "group_name"))
    assert sorted(r.equipment_id for r in compared.where("change = 'new_version'").collect()) \
        == ["1", "2"]
    after = scd2.upsert_versions(stored, changes)
    assert after.count() == 6 + 1 + 3 and after.where("current").count() == 7
    assert rows_of(after) == rows_of(scd2.replay_deliveries(first.unionByName(second)))


def test_contradictory_batch_is_rejected(spark):
    bad = batch_frame(spark, [("1", "a", "g1", T1, D1), ("1", "b", "g1", T1, D1)])
    with pytest.raises(PySparkException):
        scd2.incoming_rows(bad).collect()


def test_as_of(spark):
    rows = batch_frame(spark, [("1", "a", "g1", T1, D1), ("1", "a", "g2", T2, D2),
                               ("2", "b", "g1", T2, D3)])
    dim = scd2.replay_deliveries(rows)
    at = scd2.as_of(dim, F.lit(dt.datetime(2024, 1, 15))).collect()
    assert [(r.equipment_id, r.group_name) for r in at] == [("1", "g1")]
