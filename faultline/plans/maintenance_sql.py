"""DuckDB SQL that states what the upkeep and outlook jobs return, for cross-checking."""

from __future__ import annotations

from faultline.plans.duckdb_sql import (FAILURE_LOG_QUARANTINE_SQL, LAYER_ROW_COUNTS_SQL, MART_BASE,
                                        PARSE_BASE, REPLAYED_GOLD_SQL)

MISSED_DELIVERY_SQL = f"SELECT * EXCLUDE (etl_inserted) FROM ({REPLAYED_GOLD_SQL})"

_CLEAN_MAP = """
clean_map AS (
  SELECT DISTINCT coalesce(nullif(ltrim(e, '0'), ''), '0') AS equipment_id,
         coalesce(nullif(ltrim(s, '0'), ''), '0') AS sensor_id
  FROM (SELECT trim(equipment_id, E' \\t\\r\\n') AS e, trim(sensor_id, E' \\t\\r\\n') AS s FROM sensor_map)
  WHERE regexp_full_match(e, '[0-9]+') AND regexp_full_match(s, '[0-9]+')
),
bridged AS ("""

CLEAN_MAP_GOLD_SQL = (
    REPLAYED_GOLD_SQL.replace("\nbridged AS (", _CLEAN_MAP)
    .replace("LEFT JOIN sensor_map m ON e.sensor_id = m.sensor_id",
             "LEFT JOIN clean_map m ON e.sensor_id <> '' AND "
             "coalesce(nullif(ltrim(e.sensor_id, '0'), ''), '0') = m.sensor_id")
    .replace("TIMESTAMP '2024-01-01 00:00:00'", "TIMESTAMP '2024-02-01 00:00:00'"))

_OLD = "coalesce(CAST(created_at_dt AS DATE), {load}) < DATE '2020-01-01'"
_LINES = _OLD.format(load="delivery")
_ROWS = _OLD.format(load="CAST(partition AS DATE)")

EXPIRED_FAILURES_SQL = PARSE_BASE + f""",
gold AS ({REPLAYED_GOLD_SQL}),
lines AS (
  SELECT strftime(delivery, '%Y-%m-%d') AS partition, count(*) FILTER ({_LINES}) AS rows_deleted,
         count(*) FILTER (NOT {_LINES}) AS rows_left
  FROM events GROUP BY delivery
)
SELECT 'bronze_equipment_failure_sensors' AS table_name, * FROM lines
UNION ALL SELECT 'silver_equipment_failure_sensors', * FROM lines
UNION ALL SELECT 'gold_equipment_failure_mart', partition, count(*) FILTER ({_ROWS}), count(*) FILTER (NOT {_ROWS})
FROM gold GROUP BY partition"""

SWITCHED_ROOT_SQL = f"""
SELECT table_name, CASE WHEN table_name <> 'silver_dim_equipment' THEN '2019-07-01' END AS partition, rows
FROM ({LAYER_ROW_COUNTS_SQL.replace('2019-04-01', '2019-07-01')})"""

# Records of quarantined lines; "sensor[" is hidden while the lines are cut at "[".
_RECORDS = f"""
records AS (
  SELECT file_name, line_no, delivery, unnest(parts) AS part, unnest(range(1, len(parts) + 1)) AS record_no
  FROM (SELECT *, list_filter(string_split(replace(replace(value, 'sensor[', chr(1)), '[', chr(2) || '['), chr(2)),
                              lambda x, i: i > 1 OR x <> '') AS parts
        FROM ({FAILURE_LOG_QUARANTINE_SQL}))
  WHERE len(parts) > 1
),
pieces AS (
  SELECT file_name || chr(3) || record_no AS file_name, line_no, delivery, replace(part, chr(1), 'sensor[') AS value
  FROM records
),"""

REPAIRED_LINES_SQL = PARSE_BASE.replace("FROM failure_log", "FROM pieces").replace("WITH ", "WITH " + _RECORDS, 1) + """
SELECT string_split(file_name, chr(3))[1] AS file_name, line_no,
       CAST(string_split(file_name, chr(3))[2] AS INTEGER) AS record_no, delivery,
       created_at_dt, log_level, sensor_id, temperature, vibration
FROM events
WHERE created_at_dt IS NOT NULL AND log_level IN ('ERROR', 'WARNING') AND sensor_id <> ''
  AND temperature IS NOT NULL AND vibration IS NOT NULL"""

FAILURE_SPIKES_SQL = MART_BASE + """,
days AS (
  SELECT equipment_id, equipment_name, group_name, created_at_dt, CAST(sum(count) AS BIGINT) AS failures
  FROM mart WHERE equipment_id IS NOT NULL AND created_at_dt IS NOT NULL GROUP BY ALL
),
judged AS (
  SELECT d.*, (SELECT coalesce(sum(b.failures), 0) FROM days b
               WHERE b.equipment_id = d.equipment_id AND b.created_at_dt < d.created_at_dt
                 AND b.created_at_dt >= d.created_at_dt - 28) AS before,
         (SELECT min(b.created_at_dt) FROM days b WHERE b.equipment_id = d.equipment_id AND b.failures > 0) AS first_day
  FROM days d
)
SELECT equipment_id, equipment_name, group_name, created_at_dt, failures, CAST(before AS DOUBLE) / 28 AS mean_before
FROM judged WHERE failures >= 5 AND failures * 28 > 3 * before AND created_at_dt >= first_day + 28"""

RAW_FILES_GOLD_SQL = MART_BASE + """
SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS etl_inserted, '2024-01-01' AS partition FROM mart"""
