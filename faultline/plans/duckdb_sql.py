"""DuckDB SQL that states what the named jobs return, for cross-checking.

Each constant is one query over the three input tables registered as views
``equipment_feed``, ``sensor_map`` and ``failure_log``.  The SQL follows the
definitions literally: every event is joined row by row, and the dimension
history applies deliveries one after another with a recursive query.  It
shares no code with the Spark jobs, so agreement between the two is a real
check of the fast paths (partial sums before joins, closed-form history).
"""

from __future__ import annotations

TAB = "chr(9)"

# Mean of two-place decimals rounded half away from zero to 6 places, then to 2,
# in exact integer arithmetic; {s} is the sum and {n} the count of values.
_ROUNDED_MEAN = (
    "CASE WHEN {n} > 0 THEN CAST("
    "(CASE WHEN CAST({s} * 100 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * "
    "((((2 * abs(CAST({s} * 100 AS HUGEINT)) * 10000 + {n}) // (2 * {n})) + 5000) // 10000)"
    " AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) END"
)


def rounded_mean(column: str) -> str:
    return "CAST(" + _ROUNDED_MEAN.format(s=f"sum({column})", n=f"count({column})") + \
        " AS DECIMAL(18,2))"


_FIELDS = f"""
fields AS (
  SELECT file_name, line_no, delivery, value,
         parts[1] AS raw_time, parts[2] AS log_level, parts[3] AS raw_sensor,
         parts[5] AS raw_temperature, parts[6] AS raw_vibration
  FROM (SELECT *, string_split(value, {TAB}) AS parts FROM failure_log)
)"""

_TEXTS = """
texts AS (
  SELECT *,
         replace(replace(replace(raw_time, '[', ''), ']', ''), '/', '-') AS time_text,
         CASE WHEN t_trim = 'err' THEN '0' ELSE t_trim END AS temperature_text,
         CASE WHEN v_trim = 'err' THEN '0' ELSE v_trim END AS vibration_text
  FROM (SELECT *,
               regexp_replace(regexp_replace(raw_temperature, 'vibration|,', '', 'g'),
                              '^\\s+|\\s+$', '', 'g') AS t_trim,
               regexp_replace(regexp_replace(raw_vibration, '\\)', '', 'g'),
                              '^\\s+|\\s+$', '', 'g') AS v_trim
        FROM fields)
)"""

_EVENTS = """
events AS (
  SELECT file_name, line_no, delivery, value,
         CASE
           WHEN regexp_full_match(time_text,
                '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(time_text, '%Y-%m-%d')
         END AS created_at_dt,
         log_level,
         regexp_replace(raw_sensor, '[^0-9]', '', 'g') AS sensor_id,
         CASE WHEN regexp_full_match(temperature_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(temperature_text AS DECIMAL(18,2)) END AS temperature,
         CASE WHEN regexp_full_match(vibration_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(vibration_text AS DECIMAL(18,2)) END AS vibration
  FROM texts
)"""

_CURRENT = """
current_versions AS (
  SELECT CAST(equipment_id AS VARCHAR) AS equipment_id, name, group_name,
         timezone('UTC', extracted_at) AS updated_at_dt
  FROM equipment_feed WHERE equipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY equipment_id
                             ORDER BY extracted_at DESC, name DESC, group_name DESC) = 1
)"""

_BRIDGED = """
bridged AS (
  SELECT e.file_name, e.line_no, e.log_level, e.sensor_id, e.temperature, e.vibration,
         e.created_at_dt AS event_time, CAST(e.created_at_dt AS DATE) AS created_at_dt,
         m.equipment_id
  FROM events e LEFT JOIN sensor_map m ON e.sensor_id = m.sensor_id
)"""

_ENRICHED = """
enriched AS (
  SELECT b.*, c.equipment_id AS dim_equipment_id, c.name AS equipment_name, c.group_name,
         md5(c.equipment_id || CAST(c.updated_at_dt AS VARCHAR)) AS equipment_sk
  FROM bridged b LEFT JOIN current_versions c ON b.equipment_id = c.equipment_id
)"""

_MART_SELECT = f"""
  SELECT dim_equipment_id AS equipment_id, equipment_name, group_name, sensor_id, log_level,
         created_at_dt, CAST(count(sensor_id) AS INTEGER) AS count,
         {rounded_mean('temperature')} AS avg_temperature,
         {rounded_mean('vibration')} AS avg_vibration
  FROM {{source}}
  GROUP BY ALL"""

_MART = "mart AS (" + _MART_SELECT.format(source="enriched") + "\n)"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


PARSE_BASE = _with(_FIELDS, _TEXTS, _EVENTS)
MART_BASE = _with(_FIELDS, _TEXTS, _EVENTS, _CURRENT, _BRIDGED, _ENRICHED, _MART)

PARSED_EVENTS_SQL = PARSE_BASE + """
SELECT created_at_dt, log_level, sensor_id, temperature, vibration FROM events"""

SPLIT_FIELDS_SQL = _with(_FIELDS) + """
SELECT file_name, line_no, raw_time, log_level, raw_sensor, raw_temperature, raw_vibration
FROM fields"""

CLEAN_TIME_TEXT_SQL = _with(_FIELDS, _TEXTS) + """
SELECT file_name, line_no, time_text FROM texts"""

REPLACE_SENTINEL_SQL = _with(_FIELDS, _TEXTS) + """
SELECT file_name, line_no, temperature_text, vibration_text FROM texts"""

PARSE_TIMESTAMP_SQL = PARSE_BASE + """
SELECT file_name, line_no, created_at_dt FROM events"""

EXTRACT_SENSOR_ID_SQL = PARSE_BASE + """
SELECT file_name, line_no, sensor_id FROM events"""

PARSE_MEASURES_SQL = PARSE_BASE + """
SELECT file_name, line_no, temperature, vibration FROM events"""

EVENT_DAY_SQL = PARSE_BASE + """
SELECT file_name, line_no, CAST(created_at_dt AS DATE) AS created_at_dt FROM events"""

EVENTS_IN_2019_SQL = PARSE_BASE + """
SELECT file_name, line_no, created_at_dt, log_level, sensor_id, temperature, vibration
FROM events WHERE year(created_at_dt) IN (2019)"""

CONFORMED_MASTER_SQL = """
SELECT CAST(equipment_id AS VARCHAR) AS equipment_id, name, group_name,
       timezone('UTC', extracted_at) AS updated_at_dt, delivery
FROM equipment_feed"""

SURROGATE_KEYS_SQL = """
SELECT CAST(equipment_id AS VARCHAR) AS equipment_id,
       timezone('UTC', extracted_at) AS updated_at_dt,
       md5(CAST(equipment_id AS VARCHAR) || CAST(timezone('UTC', extracted_at) AS VARCHAR))
         AS equipment_sk
FROM equipment_feed"""

SENSOR_MAP_AUDIT_SQL = """
SELECT equipment_id, sensor_id, TIMESTAMP '2024-01-01 00:00:00' AS etl_inserted,
       '2019-04-01' AS partition
FROM sensor_map"""

SENSOR_BRIDGE_SQL = MART_BASE + """
SELECT file_name, line_no, log_level, sensor_id, temperature, vibration, created_at_dt,
       equipment_id
FROM bridged"""

CURRENT_ENRICHMENT_SQL = MART_BASE + """
SELECT file_name, line_no, log_level, sensor_id, temperature, vibration, created_at_dt,
       dim_equipment_id AS equipment_id, equipment_name, group_name,
       CASE WHEN dim_equipment_id IS NOT NULL THEN equipment_sk END AS equipment_sk
FROM enriched"""

DAILY_FAILURES_SQL = MART_BASE + """
SELECT * FROM mart"""

FAILURE_MART_2019_SQL = _with(
    _FIELDS, _TEXTS, _EVENTS, _CURRENT, _BRIDGED, _ENRICHED,
    "mart AS (" + _MART_SELECT.format(source="enriched WHERE year(event_time) IN (2019)") + "\n)"
) + """
SELECT * FROM mart"""

FAILURES_BY_LEVEL_SQL = MART_BASE + """
SELECT log_level, CAST(sum(count) AS BIGINT) AS failures FROM mart
GROUP BY log_level ORDER BY log_level NULLS LAST"""

FAILURES_BY_EQUIPMENT_SQL = MART_BASE + """
SELECT equipment_name, CAST(sum(count) AS BIGINT) AS failures FROM mart
GROUP BY equipment_name ORDER BY failures DESC, equipment_name NULLS LAST"""

GROUP_AVG_FAILURES_SQL = MART_BASE + """
SELECT group_name, avg_failures FROM (
  SELECT group_name, CAST(avg(count) AS DOUBLE) AS avg_failures, sum(count) AS total
  FROM mart GROUP BY group_name)
ORDER BY total, group_name NULLS LAST"""

GROUP_TOTAL_FAILURES_SQL = MART_BASE + """
SELECT group_name, CAST(sum(count) AS BIGINT) AS failures FROM mart
GROUP BY group_name ORDER BY failures, group_name NULLS LAST"""

GROUP_FAILURES_PER_SENSOR_SQL = MART_BASE + """
SELECT group_name,
       CASE WHEN count(DISTINCT sensor_id) > 0
            THEN CAST(sum(count) AS DOUBLE) / count(DISTINCT sensor_id) END AS avg_by_qty_sensor
FROM mart GROUP BY group_name ORDER BY avg_by_qty_sensor NULLS LAST, group_name NULLS LAST"""

TOP_SENSORS_SQL = MART_BASE + """
SELECT equipment_name, group_name, sensor_id, failures,
       CAST(row_number() OVER (ORDER BY failures DESC, equipment_name NULLS LAST,
                               group_name NULLS LAST, sensor_id NULLS LAST) AS INTEGER) AS rank
FROM (SELECT equipment_name, group_name, sensor_id, CAST(sum(count) AS BIGINT) AS failures
      FROM mart GROUP BY ALL)
ORDER BY rank LIMIT 10"""

RANK_SENSORS_SQL = MART_BASE + """
SELECT group_name, equipment_name, sensor_id, failures,
       CAST(rank() OVER (PARTITION BY group_name, equipment_name ORDER BY failures DESC)
            AS INTEGER) AS rank
FROM (SELECT group_name, equipment_name, sensor_id, CAST(sum(count) AS BIGINT) AS failures
      FROM mart WHERE log_level = 'ERROR' GROUP BY ALL)"""

FAILURES_BY_MONTH_SQL = MART_BASE + """
SELECT group_name, CAST(date_trunc('month', created_at_dt) AS DATE) AS month,
       CAST(sum(count) AS BIGINT) AS failures
FROM mart GROUP BY ALL ORDER BY group_name NULLS LAST, month NULLS LAST"""

SENSOR_FAILURE_STREAKS_SQL = MART_BASE + """
, days AS (
  SELECT DISTINCT sensor_id, created_at_dt FROM mart
  WHERE sensor_id IS NOT NULL AND created_at_dt IS NOT NULL AND count > 0
), runs AS (
  SELECT sensor_id, count(*) AS days, min(created_at_dt) AS streak_start,
         max(created_at_dt) AS streak_end
  FROM (SELECT *, created_at_dt - CAST(row_number() OVER (PARTITION BY sensor_id
                                                          ORDER BY created_at_dt) AS INTEGER)
                  AS run FROM days)
  GROUP BY sensor_id, run
)
SELECT sensor_id, CAST(days AS INTEGER) AS longest_streak, streak_start, streak_end FROM runs
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY days DESC, streak_start) = 1"""

UNMAPPED_SENSORS_SQL = PARSE_BASE + """
SELECT sensor_id, count(*) AS lines, min(created_at_dt) AS first_seen,
       max(created_at_dt) AS last_seen
FROM events
WHERE sensor_id IS NOT NULL
  AND sensor_id NOT IN (SELECT sensor_id FROM sensor_map WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id"""

UNKNOWN_EQUIPMENT_SQL = MART_BASE + """
SELECT equipment_id, count(DISTINCT sensor_id) AS sensors, count(*) AS lines
FROM bridged
WHERE equipment_id IS NOT NULL
  AND equipment_id NOT IN (SELECT equipment_id FROM current_versions)
GROUP BY equipment_id"""

RECONCILE_TOTALS_SQL = MART_BASE + """
SELECT (SELECT count(*) FROM failure_log) AS lines,
       (SELECT count(sensor_id) FROM events) AS events_with_sensor,
       (SELECT count(sensor_id) FROM bridged) AS joined_with_sensor,
       (SELECT CAST(sum(count) AS BIGINT) FROM mart) AS mart_total,
       (SELECT CAST(sum(count) AS BIGINT) FROM mart) AS level_total,
       (SELECT CAST(sum(count) AS BIGINT) FROM mart) AS equipment_total,
       (SELECT CAST(sum(count) AS BIGINT) FROM mart) AS group_total"""

FAILURE_LOG_QUARANTINE_SQL = PARSE_BASE + """
SELECT file_name, line_no, delivery, value, reason FROM (
  SELECT *, CASE
      WHEN created_at_dt IS NULL THEN 'no_time'
      WHEN log_level IS NULL OR log_level NOT IN ('ERROR', 'WARNING') THEN 'bad_level'
      WHEN sensor_id IS NULL OR sensor_id = '' THEN 'no_sensor'
      WHEN temperature IS NULL THEN 'bad_temperature'
      WHEN vibration IS NULL THEN 'bad_vibration'
    END AS reason
  FROM events)
WHERE reason IS NOT NULL"""

SENSOR_MAP_PROFILE_SQL = """
WITH pairs AS (
  SELECT equipment_id, sensor_id, count(*) AS copies FROM sensor_map GROUP BY ALL
), mappings AS (
  SELECT sensor_id, count(DISTINCT equipment_id) AS n FROM sensor_map
  WHERE sensor_id IS NOT NULL GROUP BY sensor_id
), known AS (
  SELECT DISTINCT CAST(equipment_id AS VARCHAR) AS id FROM equipment_feed
  WHERE equipment_id IS NOT NULL
)
SELECT p.equipment_id, p.sensor_id, p.copies,
       (p.equipment_id IS NULL OR p.equipment_id = '' OR p.sensor_id IS NULL OR p.sensor_id = '')
         AS blank,
       ((coalesce(p.equipment_id, '') <> ''
         AND NOT regexp_full_match(p.equipment_id, '0|[1-9][0-9]*'))
        OR (coalesce(p.sensor_id, '') <> ''
         AND NOT regexp_full_match(p.sensor_id, '0|[1-9][0-9]*'))) AS not_canonical,
       (p.sensor_id IS NOT NULL AND coalesce(m.n, 0) > 1) AS multi_mapped,
       (coalesce(p.equipment_id, '') <> '' AND p.equipment_id NOT IN (SELECT id FROM known))
         AS unknown_equipment
FROM pairs p LEFT JOIN mappings m ON p.sensor_id = m.sensor_id"""

# Deliveries applied one after another per id: a delivery's newest row opens a
# version when it is newer than the open one (state carried by the recursion).
_STEPS = """
newest AS (
  SELECT CAST(equipment_id AS VARCHAR) AS equipment_id, delivery,
         timezone('UTC', extracted_at) AS ts, name, group_name
  FROM equipment_feed WHERE equipment_id IS NOT NULL {filter}
  QUALIFY row_number() OVER (PARTITION BY equipment_id, delivery
                             ORDER BY extracted_at DESC, name DESC, group_name DESC) = 1
), steps AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY delivery) AS k FROM newest
)"""

_REPLAY = """
applied AS (
  SELECT equipment_id, k, ts AS open_ts, name AS open_name, group_name AS open_group,
         TRUE AS opened FROM steps WHERE k = 1
  UNION ALL
  SELECT s.equipment_id, s.k,
         CASE WHEN {opens} THEN s.ts ELSE a.open_ts END,
         CASE WHEN {opens} THEN s.name ELSE a.open_name END,
         CASE WHEN {opens} THEN s.group_name ELSE a.open_group END,
         {opens}
  FROM applied a JOIN steps s ON s.equipment_id = a.equipment_id AND s.k = a.k + 1
), starts AS (
  SELECT s.equipment_id, s.ts, s.name, s.group_name
  FROM steps s JOIN applied a ON a.equipment_id = s.equipment_id AND a.k = s.k
  WHERE a.opened
), versions AS (
  SELECT md5(equipment_id || CAST(ts AS VARCHAR)) AS equipment_sk, equipment_id, name,
         group_name,
         coalesce(lead(ts) OVER w, ts) AS updated_at_dt,
         lead(ts) OVER w IS NULL AS current,
         ts AS valid_from,
         coalesce(lead(ts) OVER w, TIMESTAMP '2099-01-01 12:00:00') AS valid_to
  FROM starts WINDOW w AS (PARTITION BY equipment_id ORDER BY ts)
)"""

_NEWER = "s.ts > a.open_ts"
_NEWER_AND_CHANGED = ("(s.ts > a.open_ts AND NOT (s.name IS NOT DISTINCT FROM a.open_name "
                      "AND s.group_name IS NOT DISTINCT FROM a.open_group))")


def replay_sql(filter_sql: str = "", opens: str = _NEWER) -> str:
    return ("WITH RECURSIVE " + _STEPS.format(filter=filter_sql).strip() + ","
            + _REPLAY.format(opens=opens))


REPLAY_DIMENSION_SQL = replay_sql() + """
SELECT * FROM versions"""

REPLAY_CHANGED_ONLY_SQL = replay_sql(opens=_NEWER_AND_CHANGED) + """
SELECT * FROM versions"""

CURRENT_VERSIONS_SQL = replay_sql() + """
SELECT * FROM versions WHERE current"""

DIMENSION_AS_OF_SQL = replay_sql() + """
SELECT * FROM versions
WHERE valid_from <= TIMESTAMP '2020-07-01 00:00:00' AND TIMESTAMP '2020-07-01 00:00:00' < valid_to"""

APPLY_DELIVERY_SQL = replay_sql("AND delivery <= DATE '2021-10-01'") + """
SELECT * FROM versions"""

GROUP_MOVES_SQL = replay_sql() + """
SELECT equipment_id, from_group, to_group, moved_at FROM (
  SELECT equipment_id,
         lag(group_name) OVER (PARTITION BY equipment_id ORDER BY valid_from) AS from_group,
         group_name AS to_group, valid_from AS moved_at,
         row_number() OVER (PARTITION BY equipment_id ORDER BY valid_from) AS position
  FROM versions)
WHERE position > 1 AND from_group IS DISTINCT FROM to_group"""

HISTORY_CHECK_SQL = replay_sql() + """
, flagged AS (
  SELECT *, count(*) OVER (PARTITION BY equipment_sk) > 1 AS duplicate_key,
         lag(valid_to) OVER (PARTITION BY equipment_id ORDER BY valid_from) AS previous_end,
         row_number() OVER (PARTITION BY equipment_id ORDER BY valid_from) AS row_no
  FROM versions)
SELECT equipment_id, count(*) AS versions, count(*) FILTER (WHERE current) AS open_versions,
       min(valid_from) AS first_valid_from,
       count(*) FILTER (WHERE row_no > 1 AND previous_end IS DISTINCT FROM valid_from) AS breaks,
       count(*) FILTER (WHERE duplicate_key) AS duplicate_keys
FROM flagged GROUP BY equipment_id"""

# The 2021-10-01 delivery against the history of the deliveries before it.
_DELIVERY_CHANGES = replay_sql("AND delivery < DATE '2021-10-01'") + """
, incoming AS (
  SELECT CAST(equipment_id AS VARCHAR) AS equipment_id, name, group_name,
         timezone('UTC', extracted_at) AS ts
  FROM equipment_feed WHERE equipment_id IS NOT NULL AND delivery = DATE '2021-10-01'
  QUALIFY row_number() OVER (PARTITION BY equipment_id
                             ORDER BY extracted_at DESC, name DESC, group_name DESC) = 1
), open_now AS (SELECT * FROM versions WHERE current)
, new_keys AS (
  SELECT md5(i.equipment_id || CAST(i.ts AS VARCHAR)) AS equipment_sk, i.equipment_id, i.name,
         i.group_name, i.ts AS updated_at_dt, TRUE AS current, i.ts AS valid_from,
         TIMESTAMP '2099-01-01 12:00:00' AS valid_to
  FROM incoming i WHERE i.equipment_id NOT IN (SELECT equipment_id FROM open_now)
), new_versions AS (
  SELECT md5(i.equipment_id || CAST(i.ts AS VARCHAR)) AS equipment_sk, i.equipment_id, i.name,
         i.group_name, i.ts AS updated_at_dt, TRUE AS current, i.ts AS valid_from,
         TIMESTAMP '2099-01-01 12:00:00' AS valid_to
  FROM incoming i JOIN open_now o ON o.equipment_id = i.equipment_id AND o.updated_at_dt < i.ts
), closed_versions AS (
  SELECT o.equipment_sk, o.equipment_id, o.name, o.group_name, i.ts AS updated_at_dt,
         FALSE AS current, o.valid_from, i.ts AS valid_to
  FROM incoming i JOIN open_now o ON o.equipment_id = i.equipment_id AND o.updated_at_dt < i.ts
)"""

SCD2_NEW_KEYS_SQL = _DELIVERY_CHANGES + "\nSELECT * FROM new_keys"
SCD2_NEW_VERSIONS_SQL = _DELIVERY_CHANGES + "\nSELECT * FROM new_versions"
SCD2_CLOSED_VERSIONS_SQL = _DELIVERY_CHANGES + "\nSELECT * FROM closed_versions"
SCD2_CHANGES_SQL = _DELIVERY_CHANGES + """
SELECT * FROM new_keys UNION ALL SELECT * FROM new_versions
UNION ALL SELECT * FROM closed_versions"""

AS_OF_MART_SQL = replay_sql() + "," + ",".join([_FIELDS, _TEXTS, _EVENTS, _BRIDGED]) + """
, enriched AS (
  SELECT b.*, v.equipment_id AS dim_equipment_id, v.name AS equipment_name, v.group_name
  FROM bridged b LEFT JOIN versions v
    ON b.equipment_id = v.equipment_id AND v.valid_from <= b.event_time
   AND b.event_time < v.valid_to
)""" + _MART_SELECT.format(source="enriched")

EQUIPMENT_BATCH_PROFILE_SQL = """
WITH per_id AS (
  SELECT equipment_id, delivery, max(extracted_at) AS newest,
         count(DISTINCT extracted_at) AS times
  FROM equipment_feed WHERE equipment_id IS NOT NULL GROUP BY ALL
), prior AS (
  SELECT *, max(newest) OVER (PARTITION BY equipment_id ORDER BY delivery
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_newest
  FROM per_id
), rows_ AS (
  SELECT f.delivery, count(*) AS rows,
         count(*) FILTER (WHERE f.equipment_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE f.equipment_id IS NOT NULL AND f.extracted_at <= p.prior_newest)
           AS stale_rows,
         count(*) FILTER (WHERE f.name IS NULL OR f.group_name IS NULL) AS incomplete_rows
  FROM equipment_feed f LEFT JOIN prior p
    ON p.equipment_id = f.equipment_id AND p.delivery = f.delivery
  GROUP BY f.delivery
), distinct_rows AS (
  SELECT delivery, count(*) AS n FROM (SELECT DISTINCT * FROM equipment_feed) GROUP BY delivery
), ids AS (
  SELECT delivery, count(*) FILTER (WHERE times > 1) AS repeated_ids, count(*) AS ids
  FROM per_id GROUP BY delivery
)
SELECT r.delivery, r.rows, r.null_ids, r.rows - d.n AS repeated_rows, r.stale_rows,
       coalesce(i.repeated_ids, 0) AS repeated_ids, coalesce(i.ids, 0) AS ids, r.incomplete_rows
FROM rows_ r JOIN distinct_rows d USING (delivery) LEFT JOIN ids i USING (delivery)
ORDER BY r.delivery"""


# Layer loads --------------------------------------------------------------
# Loads of one date L (default 2019-04-01, run_ts 2024-01-01 00:00:00 UTC).

_RUN_TS = "TIMESTAMP '2024-01-01 00:00:00'"


def _load_mart(load_filter: str, current_filter: str, partition_expr: str) -> str:
    """Mart rows of the lines selected by ``load_filter`` with audit columns."""
    current = _CURRENT.replace("WHERE equipment_id IS NOT NULL",
                               f"WHERE equipment_id IS NOT NULL {current_filter}")
    fields = _FIELDS.replace("FROM failure_log", f"FROM failure_log {load_filter}")
    return _with(fields, _TEXTS, _EVENTS, current, _BRIDGED, _ENRICHED, _MART) + f"""
SELECT *, {_RUN_TS} AS etl_inserted, {partition_expr} AS partition FROM mart"""


BRONZE_LOG_PARTITION_SQL = f"""
SELECT value, {_RUN_TS} AS etl_inserted, '2019-04-01' AS partition
FROM failure_log WHERE delivery = DATE '2019-04-01'"""

SILVER_EVENTS_PARTITION_SQL = PARSE_BASE.replace(
    "FROM failure_log", "FROM failure_log WHERE delivery = DATE '2019-04-01'") + f"""
SELECT created_at_dt, log_level, sensor_id, temperature, vibration,
       {_RUN_TS} AS etl_inserted, '2019-04-01' AS partition
FROM events"""

GOLD_PARTITION_SQL = _load_mart("WHERE delivery = DATE '2019-04-01'",
                                "AND delivery <= DATE '2019-04-01'", "'2019-04-01'")

# Every load date in order: the lines of load L meet, per equipment, the newest
# row among the deliveries up to L.
REPLAYED_GOLD_SQL = _with(
    _FIELDS, _TEXTS, _EVENTS,
    """
loads AS (SELECT DISTINCT delivery AS load_date FROM failure_log)""",
    """
current_at_load AS (
  SELECT l.load_date, CAST(f.equipment_id AS VARCHAR) AS equipment_id, f.name, f.group_name
  FROM loads l JOIN equipment_feed f ON f.delivery <= l.load_date
  WHERE f.equipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.load_date, f.equipment_id
                             ORDER BY f.extracted_at DESC, f.name DESC, f.group_name DESC) = 1
)""",
    """
bridged AS (
  SELECT e.delivery, e.log_level, e.sensor_id, e.temperature, e.vibration,
         CAST(e.created_at_dt AS DATE) AS created_at_dt, m.equipment_id
  FROM events e LEFT JOIN sensor_map m ON e.sensor_id = m.sensor_id
)""",
    """
enriched AS (
  SELECT b.*, c.equipment_id AS dim_equipment_id, c.name AS equipment_name, c.group_name
  FROM bridged b LEFT JOIN current_at_load c
    ON c.load_date = b.delivery AND b.equipment_id = c.equipment_id
)""") + f"""
SELECT dim_equipment_id AS equipment_id, equipment_name, group_name, sensor_id, log_level,
       created_at_dt, CAST(count(sensor_id) AS INTEGER) AS count,
       {rounded_mean('temperature')} AS avg_temperature,
       {rounded_mean('vibration')} AS avg_vibration,
       {_RUN_TS} AS etl_inserted, strftime(delivery, '%Y-%m-%d') AS partition
FROM enriched
GROUP BY dim_equipment_id, equipment_name, group_name, sensor_id, log_level, created_at_dt,
         delivery"""

REPLACED_PARTITIONS_SQL = PARSE_BASE + """
SELECT created_at_dt, log_level, sensor_id, temperature, vibration, '2019-03-01' AS partition
FROM events WHERE delivery = DATE '2019-03-01'
UNION ALL
SELECT created_at_dt, log_level, sensor_id, temperature, vibration, '2019-02-01' AS partition
FROM events WHERE delivery = DATE '2019-02-01' AND log_level = 'WARNING'"""

UPSERTED_EQUIPMENT_SQL = """
WITH target AS (
  SELECT equipment_id, name, group_name, timezone('UTC', extracted_at) AS updated_at_dt
  FROM equipment_feed WHERE equipment_id IS NOT NULL AND delivery <= DATE '2021-07-01'
  QUALIFY row_number() OVER (PARTITION BY equipment_id
                             ORDER BY extracted_at DESC, name DESC, group_name DESC) = 1
), source AS (
  SELECT equipment_id, name, group_name, timezone('UTC', extracted_at) AS updated_at_dt
  FROM equipment_feed WHERE equipment_id IS NOT NULL AND delivery = DATE '2021-10-01'
  QUALIFY row_number() OVER (PARTITION BY equipment_id
                             ORDER BY extracted_at DESC, name DESC, group_name DESC) = 1
  UNION ALL
  SELECT equipment_id, name, group_name, timezone('UTC', extracted_at)
  FROM equipment_feed WHERE equipment_id IS NULL AND delivery = DATE '2021-10-01'
)
SELECT * FROM target WHERE equipment_id NOT IN (SELECT equipment_id FROM source
                                                WHERE equipment_id IS NOT NULL)
UNION ALL SELECT * FROM source"""

PUBLISHED_BRONZE_SQL = """
SELECT 'bronze_equipment' AS table_name, strftime(delivery, '%Y-%m-%d') AS partition,
       count(*) AS rows
FROM equipment_feed WHERE delivery IN (DATE '2019-04-01', DATE '2019-07-01') GROUP BY delivery
UNION ALL
SELECT 'bronze_equipment_sensors', '2019-04-01', count(*) FROM sensor_map
UNION ALL
SELECT 'bronze_equipment_failure_sensors', strftime(delivery, '%Y-%m-%d'), count(*)
FROM failure_log WHERE delivery IN (DATE '2019-04-01', DATE '2019-07-01') GROUP BY delivery"""

LAYER_ROW_COUNTS_SQL = replay_sql("AND delivery <= DATE '2019-04-01'") + """
, gold AS (""" + GOLD_PARTITION_SQL.replace("WITH ", "WITH ", 1).replace("\n", "\n  ") + """
)
SELECT 'bronze_equipment' AS table_name,
       (SELECT count(*) FROM equipment_feed WHERE delivery = DATE '2019-04-01') AS rows
UNION ALL SELECT 'bronze_equipment_sensors', (SELECT count(*) FROM sensor_map)
UNION ALL SELECT 'bronze_equipment_failure_sensors',
       (SELECT count(*) FROM failure_log WHERE delivery = DATE '2019-04-01')
UNION ALL SELECT 'silver_dim_equipment', (SELECT count(*) FROM versions)
UNION ALL SELECT 'silver_equipment_failure_sensors',
       (SELECT count(*) FROM failure_log WHERE delivery = DATE '2019-04-01')
UNION ALL SELECT 'gold_equipment_failure_mart', (SELECT count(*) FROM gold)"""

STORED_MART_REPORTS_SQL = f"""
WITH gold AS ({REPLAYED_GOLD_SQL})
SELECT 'level' AS report, log_level, NULL::VARCHAR AS equipment_name, NULL::VARCHAR AS group_name,
       NULL::VARCHAR AS sensor_id, CAST(sum(count) AS BIGINT) AS failures,
       NULL::DOUBLE AS avg_failures, NULL::DOUBLE AS avg_by_qty_sensor
FROM gold GROUP BY log_level
UNION ALL
SELECT 'equipment', NULL, equipment_name, NULL, NULL, CAST(sum(count) AS BIGINT), NULL, NULL
FROM gold GROUP BY equipment_name
UNION ALL
SELECT 'group', NULL, NULL, group_name, NULL, CAST(sum(count) AS BIGINT), avg(count),
       CAST(sum(count) AS DOUBLE) / nullif(count(DISTINCT sensor_id), 0)
FROM gold GROUP BY group_name
UNION ALL
SELECT * FROM (
  SELECT 'top_sensors', NULL, equipment_name, group_name, sensor_id,
         CAST(sum(count) AS BIGINT) AS failures, NULL, NULL
  FROM gold GROUP BY equipment_name, group_name, sensor_id
  ORDER BY failures DESC, equipment_name NULLS LAST, group_name NULLS LAST, sensor_id NULLS LAST
  LIMIT 10)"""

_KEPT_EVENTS = """
kept AS (
  SELECT * FROM events e
  WHERE delivery <> DATE '2019-07-01' OR (created_at_dt IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM failure_log a JOIN failure_log b
      ON a.file_name = b.file_name AND a.line_no = b.line_no - 1 AND a.value = b.value
         AND a.delivery = b.delivery
    WHERE b.file_name = e.file_name AND b.line_no = e.line_no))
),
bridged AS ("""

CORRECTED_GOLD_SQL = (
    REPLAYED_GOLD_SQL.replace("\nbridged AS (", _KEPT_EVENTS).replace("FROM events e LEFT", "FROM kept e LEFT")
    .replace(f"{_RUN_TS} AS", f"CASE WHEN delivery = DATE '2019-07-01' THEN TIMESTAMP '2024-02-01 00:00:00' "
                              f"ELSE {_RUN_TS} END AS"))

TIME_BETWEEN_FAILURES_SQL = _with(_FIELDS, _TEXTS, _EVENTS, _CURRENT) + """,
times AS (
  SELECT DISTINCT m.equipment_id, e.created_at_dt AS moment
  FROM events e JOIN sensor_map m ON e.sensor_id = m.sensor_id WHERE e.created_at_dt IS NOT NULL
),
gaps AS (
  SELECT *, lag(moment) OVER w AS since, epoch(moment) - epoch(lag(moment) OVER w) AS seconds
  FROM times WINDOW w AS (PARTITION BY equipment_id ORDER BY moment)
),
longest AS (
  SELECT * FROM gaps WHERE since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY seconds DESC, since) = 1
),
found AS (
  SELECT equipment_id, count(*) AS n, min(moment) AS first_failure, max(moment) AS last_failure,
         avg(seconds) / 3600 AS mean_hours
  FROM gaps GROUP BY equipment_id
)
SELECT c.equipment_id, c.name AS equipment_name, c.group_name, coalesce(f.n, 0) AS failure_times,
       f.first_failure, f.last_failure, f.mean_hours, l.seconds / 3600 AS longest_hours,
       l.since AS longest_from
FROM current_versions c LEFT JOIN found f USING (equipment_id) LEFT JOIN longest l USING (equipment_id)"""

WARNING_LEAD_SQL = MART_BASE + """,
levels AS (
  SELECT DISTINCT sensor_id, created_at_dt AS moment, log_level FROM events
  WHERE created_at_dt IS NOT NULL AND sensor_id <> '' AND log_level IN ('ERROR', 'WARNING')
),
errors AS (
  SELECT sensor_id, moment, lag(moment) OVER (PARTITION BY sensor_id ORDER BY moment) AS previous
  FROM levels WHERE log_level = 'ERROR'
),
leads AS (
  SELECT e.sensor_id, e.moment, epoch(e.moment) - epoch(min(w.moment)) AS seconds
  FROM errors e LEFT JOIN levels w
    ON w.log_level = 'WARNING' AND w.sensor_id = e.sensor_id AND w.moment < e.moment
       AND (e.previous IS NULL OR w.moment > e.previous)
  GROUP BY e.sensor_id, e.moment
)
SELECT r.group_name, count(*) AS errors, count(l.seconds) AS announced,
       avg(l.seconds) / 3600 AS mean_lead_hours
FROM enriched r JOIN leads l ON l.sensor_id = r.sensor_id AND l.moment = r.event_time
WHERE r.log_level = 'ERROR'
GROUP BY r.group_name"""
