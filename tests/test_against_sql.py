"""Each batch job against the DuckDB statement of what it returns."""

import pytest

from faultline.compare import diff, duckdb_rows, spark_rows
from faultline.plans import duckdb_sql as sql
from faultline.plans import jobs, load_jobs
from faultline.plans import maintenance_sql as upkeep_sql

BATCH = [
    (jobs.parse_failure_log, sql.PARSED_EVENTS_SQL),
    (jobs.failure_mart, sql.FAILURE_MART_2019_SQL),
    (jobs.replay_dimension, sql.REPLAY_DIMENSION_SQL),
    (jobs.apply_equipment_delivery, sql.APPLY_DELIVERY_SQL),
    (jobs.split_log_fields, sql.SPLIT_FIELDS_SQL),
    (jobs.clean_log_time_text, sql.CLEAN_TIME_TEXT_SQL),
    (jobs.parse_log_timestamp, sql.PARSE_TIMESTAMP_SQL),
    (jobs.extract_log_sensor_id, sql.EXTRACT_SENSOR_ID_SQL),
    (jobs.replace_log_sentinel, sql.REPLACE_SENTINEL_SQL),
    (jobs.parse_log_measures, sql.PARSE_MEASURES_SQL),
    (jobs.log_event_day, sql.EVENT_DAY_SQL),
    (jobs.events_in_years, sql.EVENTS_IN_2019_SQL),
    (jobs.conform_equipment, sql.CONFORMED_MASTER_SQL),
    (jobs.equipment_surrogate_keys, sql.SURROGATE_KEYS_SQL),
    (jobs.sensor_map_with_audit, sql.SENSOR_MAP_AUDIT_SQL),
    (jobs.sensor_bridge, sql.SENSOR_BRIDGE_SQL),
    (jobs.current_enrichment, sql.CURRENT_ENRICHMENT_SQL),
    (jobs.daily_failures, sql.DAILY_FAILURES_SQL),
    (jobs.daily_failures_as_of, sql.AS_OF_MART_SQL),
    (jobs.report_failures_by_level, sql.FAILURES_BY_LEVEL_SQL),
    (jobs.report_failures_by_equipment, sql.FAILURES_BY_EQUIPMENT_SQL),
    (jobs.report_group_avg_failures, sql.GROUP_AVG_FAILURES_SQL),
    (jobs.report_group_total_failures, sql.GROUP_TOTAL_FAILURES_SQL),
    (jobs.report_group_failures_per_sensor, sql.GROUP_FAILURES_PER_SENSOR_SQL),
    (jobs.report_top_sensors, sql.TOP_SENSORS_SQL),
    (jobs.report_rank_sensors, sql.RANK_SENSORS_SQL),
    (jobs.report_failure_spikes, upkeep_sql.FAILURE_SPIKES_SQL),
    (jobs.report_unmapped_sensors, sql.UNMAPPED_SENSORS_SQL),
    (jobs.report_failures_by_month, sql.FAILURES_BY_MONTH_SQL),
    (jobs.report_sensor_failure_streaks, sql.SENSOR_FAILURE_STREAKS_SQL),
    (jobs.report_time_between_failures, sql.TIME_BETWEEN_FAILURES_SQL),
    (jobs.report_warning_lead, sql.WARNING_LEAD_SQL),
    (jobs.report_unknown_equipment, sql.UNKNOWN_EQUIPMENT_SQL),
    (jobs.reconcile_mart_totals, sql.RECONCILE_TOTALS_SQL),
    (jobs.failure_log_quarantine, sql.FAILURE_LOG_QUARANTINE_SQL),
    (jobs.sensor_map_profile, sql.SENSOR_MAP_PROFILE_SQL),
    (jobs.equipment_batch_profile, sql.EQUIPMENT_BATCH_PROFILE_SQL),
    (jobs.current_equipment_versions, sql.CURRENT_VERSIONS_SQL),
    (jobs.scd2_new_keys, sql.SCD2_NEW_KEYS_SQL),
    (jobs.scd2_new_versions, sql.SCD2_NEW_VERSIONS_SQL),
    (jobs.scd2_closed_versions, sql.SCD2_CLOSED_VERSIONS_SQL),
    (jobs.scd2_changes, sql.SCD2_CHANGES_SQL),
    (jobs.dimension_as_of, sql.DIMENSION_AS_OF_SQL),
    (jobs.dimension_history_check, sql.HISTORY_CHECK_SQL),
    (jobs.report_group_moves, sql.GROUP_MOVES_SQL),
    (jobs.replay_dimension_changed_only, sql.REPLAY_CHANGED_ONLY_SQL),
]

LOADS = [
    (load_jobs.bronze_load, sql.BRONZE_LOG_PARTITION_SQL),
    (load_jobs.silver_load, sql.SILVER_EVENTS_PARTITION_SQL),
    (load_jobs.gold_load, sql.GOLD_PARTITION_SQL),
    (load_jobs.run_load, sql.GOLD_PARTITION_SQL),
    (load_jobs.scan_silver_partition, sql.SILVER_EVENTS_PARTITION_SQL),
    (load_jobs.replace_partition_sequence, sql.REPLACED_PARTITIONS_SQL),
    (load_jobs.upsert_equipment, sql.UPSERTED_EQUIPMENT_SQL),
    (load_jobs.publish_bronze_twice, sql.PUBLISHED_BRONZE_SQL),
    (load_jobs.drop_and_redeclare, sql.LAYER_ROW_COUNTS_SQL),
    (load_jobs.declare_over_existing_load, sql.LAYER_ROW_COUNTS_SQL),
    (load_jobs.backfill_all_loads, sql.REPLAYED_GOLD_SQL),
    (load_jobs.report_stored_mart, sql.STORED_MART_REPORTS_SQL),
    (load_jobs.correct_delivery, sql.CORRECTED_GOLD_SQL),
    (load_jobs.apply_stored_delivery, sql.APPLY_DELIVERY_SQL),
    (load_jobs.route_checked_failure_log, sql.FAILURE_LOG_QUARANTINE_SQL),
    (load_jobs.repair_quarantined_lines, upkeep_sql.REPAIRED_LINES_SQL),
    (load_jobs.load_missed_delivery, upkeep_sql.MISSED_DELIVERY_SQL),
    (load_jobs.gold_with_clean_map, upkeep_sql.CLEAN_MAP_GOLD_SQL),
    (load_jobs.expire_old_failures, upkeep_sql.EXPIRED_FAILURES_SQL),
    (load_jobs.switch_storage_root, upkeep_sql.SWITCHED_ROOT_SQL),
]


def check(spark, folder, job, statement):
    problems = diff(spark_rows(job(spark, folder)), duckdb_rows(folder, statement))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("job, statement", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_job_at_sf001(spark, sf_mid, job, statement):
    check(spark, sf_mid, job, statement)


@pytest.mark.parametrize("job, statement", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_job_on_odd_tables(spark, odd_dir, job, statement):
    check(spark, odd_dir, job, statement)


@pytest.mark.parametrize("job, statement", LOADS, ids=[j.__name__ for j, _ in LOADS])
def test_load_job(spark, sf_small, job, statement):
    check(spark, sf_small, job, statement)


def test_replayed_loads(spark, sf_small):
    check(spark, sf_small, load_jobs.replay_all_loads, sql.REPLAYED_GOLD_SQL)
