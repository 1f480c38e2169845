"""Plan shape: no Python evaluation, no nested-loop or cartesian joins,
column pruning at the scans and pre-aggregation before the mart's joins."""

import contextlib
import io

import pytest

from faultline.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")

JOBS = [jobs.parse_failure_log, jobs.failure_mart, jobs.daily_failures, jobs.daily_failures_as_of,
        jobs.replay_dimension, jobs.replay_dimension_changed_only, jobs.report_rank_sensors,
        jobs.report_top_sensors, jobs.report_unmapped_sensors, jobs.report_unknown_equipment,
        jobs.reconcile_mart_totals, jobs.approx_top_sensors, jobs.sensor_map_profile,
        jobs.equipment_batch_profile, jobs.apply_equipment_delivery, jobs.failure_log_quarantine]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_nested_loop(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in text, f"{job.__name__} plans a {node}"


def test_log_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(jobs.failure_mart(spark, sf_small))
    scans = [block for block in text.split("\n\n") if "failure_log.parquet" in block]
    schemas = [line for block in scans for line in block.splitlines() if "ReadSchema" in line]
    assert schemas and all(line.strip() == "ReadSchema: struct<value:string>" for line in schemas)


def test_mart_aggregates_before_joining(spark, sf_small):
    text = plan_text(jobs.failure_mart(spark, sf_small), "extended")
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    lines = optimized.splitlines()
    first_join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[first_join:])
    assert "Aggregate" in below, "events are reduced to partial sums below the joins"


def test_range_joins_stay_equi_joins(spark, sf_small):
    from pyspark.sql import functions as F

    from faultline.operators import mart, scd2
    from faultline.sources import tables

    feed = tables.conform_master(tables.read_equipment_feed(spark, sf_small))
    versions = scd2.replay_deliveries(feed, keep_deliveries=True)
    events = jobs.parsed_lines(spark, sf_small, keep=()).withColumn("load_date",
                                                                     F.to_date("created_at_dt"))
    per_load = mart.daily_failure_mart_per_load(events, tables.read_sensor_map(spark, sf_small),
                                                versions)
    for df in (per_load, jobs.daily_failures_as_of(spark, sf_small)):
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
        assert "HashJoin" in text or "SortMergeJoin" in text
