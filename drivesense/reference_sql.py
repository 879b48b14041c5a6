"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each constant reads the input tables as views named after them and is written
in the most literal form -- whole-history window functions, the multiplying
join of the incident timeline -- so comparing it with the Spark jobs checks
their distributed rewrites. Times are handled as epoch microseconds, so the
SQL does not depend on a session time zone.
"""

from __future__ import annotations

# Valid, de-duplicated readings.
VALID_READINGS_SQL = """
SELECT DISTINCT driver_id, event_time, lat, lng, acc_x, acc_y, pitch, roll
FROM sensor_readings
WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
  AND lat IS NOT NULL AND lng IS NOT NULL AND acc_x IS NOT NULL AND acc_y IS NOT NULL
  AND pitch IS NOT NULL AND roll IS NOT NULL
  AND isfinite(lat) AND isfinite(lng) AND isfinite(acc_x) AND isfinite(acc_y)
  AND isfinite(pitch) AND isfinite(roll)
"""

WINDOW_STATS_CTE = f"""
v AS ({VALID_READINGS_SQL}),
stats AS (
  SELECT driver_id,
         to_timestamp((epoch_us(event_time) - epoch_us(event_time) % 5000000) // 1000000) AS window_start,
         avg(pitch) AS avg_pitch, avg(roll) AS avg_roll, avg(acc_y) AS avg_acc_y,
         avg(acc_x) AS avg_acc_x, max(roll) AS max_roll, min(roll) AS min_roll,
         max(acc_x) AS max_acc_x, min(acc_x) AS min_acc_x, max(lat) AS lat, max(lng) AS lng,
         count(*) AS n_readings
  FROM v GROUP BY ALL
)"""

WINDOW_STATS_SQL = f"WITH {WINDOW_STATS_CTE} SELECT * FROM stats"

WINDOW_FLAGS_CTE = WINDOW_STATS_CTE + """,
flags AS (
  SELECT driver_id, window_start, lat, lng,
         avg_pitch < -0.14::DOUBLE AND avg_acc_y > 0.38::DOUBLE AS is_ha,
         avg_pitch > 0.25::DOUBLE AND avg_acc_y < -1.0::DOUBLE AS is_hd,
         avg_roll > 0.3::DOUBLE AND avg_acc_x < -1.5::DOUBLE AS is_slt,
         avg_roll < -0.3::DOUBLE AND avg_acc_x > 1.5::DOUBLE AS is_srt,
         abs(max_roll - min_roll) > 0.3::DOUBLE AND abs(max_acc_x - min_acc_x) > 1.5::DOUBLE AS is_slc
  FROM stats
)"""

HARD_ACCELERATION_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT driver_id, window_start, avg_pitch, avg_acc_y FROM stats
WHERE avg_pitch < -0.14::DOUBLE AND avg_acc_y > 0.38::DOUBLE"""

HARD_DECELERATION_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT driver_id, window_start, avg_pitch, avg_acc_y FROM stats
WHERE avg_pitch > 0.25::DOUBLE AND avg_acc_y < -1.0::DOUBLE"""

SHARP_LEFT_TURN_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT driver_id, window_start, avg_roll, avg_acc_x FROM stats
WHERE avg_roll > 0.3::DOUBLE AND avg_acc_x < -1.5::DOUBLE"""

SHARP_RIGHT_TURN_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT driver_id, window_start, avg_roll, avg_acc_x FROM stats
WHERE avg_roll < -0.3::DOUBLE AND avg_acc_x > 1.5::DOUBLE"""

SHARP_LANE_CHANGE_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT driver_id, window_start, abs(max_roll - min_roll) AS roll_range,
       abs(max_acc_x - min_acc_x) AS acc_x_range FROM stats
WHERE abs(max_roll - min_roll) > 0.3::DOUBLE AND abs(max_acc_x - min_acc_x) > 1.5::DOUBLE"""

WINDOW_FLAGS_SQL = f"WITH {WINDOW_FLAGS_CTE} SELECT * FROM flags"

FLAGS_THROUGH_SQL_FUNCTIONS_SQL = f"""WITH {WINDOW_FLAGS_CTE}
SELECT driver_id, window_start, is_ha, is_hd, is_slt, is_srt, is_slc FROM flags"""

INCIDENT_ROWS_SQL = f"""WITH {WINDOW_FLAGS_CTE}
SELECT driver_id, 'Hard Acceleration' AS incident_type, window_start AS ts FROM flags WHERE is_ha
UNION ALL SELECT driver_id, 'Hard Deceleration', window_start FROM flags WHERE is_hd
UNION ALL SELECT driver_id, 'Sharp Left Turn', window_start FROM flags WHERE is_slt
UNION ALL SELECT driver_id, 'Sharp Right Turn', window_start FROM flags WHERE is_srt
UNION ALL SELECT driver_id, 'Sharp Lane Change', window_start FROM flags WHERE is_slc"""


def scored_windows_cte(prior: bool) -> str:
    """SQL of scored windows; with ``prior`` the counters start from driver_counters."""
    base = "" if not prior else """
  LEFT JOIN driver_counters p USING (driver_id)"""
    add = (lambda c: f"coalesce(p.{c}, 0) + ") if prior else (lambda c: "")
    return WINDOW_FLAGS_CTE + f""",
counters AS (
  SELECT f.*,
    {add('cnt_ha')}sum(is_ha::BIGINT) OVER w AS cnt_ha,
    {add('cnt_hd')}sum(is_hd::BIGINT) OVER w AS cnt_hd,
    {add('cnt_slt')}sum(is_slt::BIGINT) OVER w AS cnt_slt,
    {add('cnt_srt')}sum(is_srt::BIGINT) OVER w AS cnt_srt,
    {add('cnt_slc')}sum(is_slc::BIGINT) OVER w AS cnt_slc,
    {add('total')}count(*) OVER w AS total
  FROM flags f{base}
  WINDOW w AS (PARTITION BY f.driver_id ORDER BY f.window_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT *, 1000 - (100 * (cnt_ha / total::DOUBLE) + 100 * (cnt_hd / total::DOUBLE)
                    + 100 * ((cnt_slt + cnt_srt + cnt_slc) / total::DOUBLE)) AS score
  FROM counters
)"""


RUNNING_COUNTERS_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, window_start, cnt_ha, cnt_hd, cnt_slt, cnt_srt, cnt_slc, total FROM counters"""

PENALTIES_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, window_start, 100 * (cnt_ha / total::DOUBLE) AS acc_penalty,
       100 * (cnt_hd / total::DOUBLE) AS dec_penalty,
       100 * ((cnt_slt + cnt_srt + cnt_slc) / total::DOUBLE) AS turn_penalty
FROM counters"""

SAFETY_SCORE_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, window_start, score, score < 950 AS is_rash FROM scored"""

CURRENT_SCORES_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, window_start AS last_window, score, total, score < 950 AS is_rash
FROM scored QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY window_start DESC) = 1"""

SCORE_BACKFILL_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, window_start, is_ha, is_hd, is_slt, is_srt, is_slc, cnt_ha, cnt_hd, cnt_slt,
       cnt_srt, cnt_slc, total, score, score < 950 AS is_rash FROM scored"""

RASH_SCORES_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, score::FLOAT AS score, window_start AS ts FROM scored WHERE score < 950"""

ALERT_MESSAGES_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, window_start, 'map_channel' AS topic, driver_id::VARCHAR AS key, lat, lng, score,
       json_object('driverId', driver_id, 'lat', lat, 'lng', lng, 'score', score)::VARCHAR AS value
FROM scored WHERE score < 950"""

INCREMENTAL_COUNTERS_SQL = f"""WITH {scored_windows_cte(True)}
SELECT driver_id, window_start, cnt_ha, cnt_hd, cnt_slt, cnt_srt, cnt_slc, total, score FROM scored"""

DRIVER_STATE_SNAPSHOT_SQL = f"""WITH {WINDOW_FLAGS_CTE},
new AS (SELECT driver_id, sum(is_ha::BIGINT) AS cnt_ha, sum(is_hd::BIGINT) AS cnt_hd,
               sum(is_slt::BIGINT) AS cnt_slt, sum(is_srt::BIGINT) AS cnt_srt,
               sum(is_slc::BIGINT) AS cnt_slc, count(*) AS total FROM flags GROUP BY driver_id),
s AS (
  SELECT coalesce(n.driver_id, p.driver_id) AS driver_id,
         coalesce(n.cnt_ha, 0) + coalesce(p.cnt_ha, 0) AS cnt_ha,
         coalesce(n.cnt_hd, 0) + coalesce(p.cnt_hd, 0) AS cnt_hd,
         coalesce(n.cnt_slt, 0) + coalesce(p.cnt_slt, 0) AS cnt_slt,
         coalesce(n.cnt_srt, 0) + coalesce(p.cnt_srt, 0) AS cnt_srt,
         coalesce(n.cnt_slc, 0) + coalesce(p.cnt_slc, 0) AS cnt_slc,
         coalesce(n.total, 0) + coalesce(p.total, 0) AS total
  FROM new n FULL OUTER JOIN driver_counters p ON n.driver_id = p.driver_id)
SELECT *, CASE WHEN total > 0 THEN 1000 - (100 * (cnt_ha / total::DOUBLE) + 100 * (cnt_hd / total::DOUBLE)
          + 100 * ((cnt_slt + cnt_srt + cnt_slc) / total::DOUBLE)) END AS score FROM s"""

_DAY = "(DATE '1970-01-01' + CAST(epoch_us(window_start) // 86400000000 AS INTEGER))"

FLEET_DAILY_SUMMARY_SQL = f"""WITH {scored_windows_cte(False)}
SELECT {_DAY} AS day, count(DISTINCT driver_id) AS active_drivers, count(*) AS n_windows,
       count(*) FILTER (WHERE is_ha) AS n_ha, count(*) FILTER (WHERE is_hd) AS n_hd,
       count(*) FILTER (WHERE is_slt) AS n_slt, count(*) FILTER (WHERE is_srt) AS n_srt,
       count(*) FILTER (WHERE is_slc) AS n_slc, count(*) FILTER (WHERE score < 950) AS n_rash,
       avg(score) AS avg_score
FROM scored GROUP BY 1"""

DRIVER_DAILY_SUMMARY_SQL = f"""WITH {scored_windows_cte(False)}
SELECT driver_id, {_DAY} AS day, count(*) AS n_windows,
       sum(is_ha::BIGINT + is_hd::BIGINT + is_slt::BIGINT + is_srt::BIGINT + is_slc::BIGINT) AS n_incidents,
       count(*) FILTER (WHERE score < 950) AS n_rash, min(score) AS min_score,
       arg_max(score, window_start) AS last_score
FROM scored GROUP BY 1, 2"""

RISKIEST_DRIVERS_TOPK_SQL = f"""WITH {scored_windows_cte(False)},
cur AS (SELECT driver_id, score, total FROM scored
        QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY window_start DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY score, driver_id) AS INTEGER) AS rank, driver_id, score, total
FROM cur ORDER BY score, driver_id LIMIT 100"""

SCORE_BAND_HISTOGRAM_SQL = f"""WITH {scored_windows_cte(False)},
cur AS (SELECT driver_id, score FROM scored
        QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY window_start DESC) = 1)
SELECT CAST(floor(score / 50) * 50 AS INTEGER) AS band, count(*) AS n_drivers,
       count(*) FILTER (WHERE score < 950) AS n_rash
FROM cur GROUP BY 1"""

ALERT_HOTSPOTS_SQL = f"""WITH {scored_windows_cte(False)}
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lng * 100) AS BIGINT) AS cell_lng,
       count(*) AS n_alerts, count(DISTINCT driver_id) AS n_drivers, min(score) AS min_score
FROM scored WHERE score < 950 GROUP BY 1, 2"""

UNKNOWN_DRIVERS_SQL = f"""WITH v AS ({VALID_READINGS_SQL})
SELECT driver_id, count(*) AS n_readings,
       count(DISTINCT epoch_us(event_time) - epoch_us(event_time) % 5000000) AS n_windows,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM v WHERE driver_id NOT IN (SELECT driver_id FROM drivers) GROUP BY driver_id"""

TELEMETRY_LINES_CTE = r"""
parts AS (
  SELECT file_name, file_time, line_no, line, string_split(line, ',') AS p FROM telemetry_lines
),
fields AS (
  SELECT *, len(p) AS n,
         trim(p[1], ' ' || chr(9) || chr(13)) AS f1, trim(p[2], ' ' || chr(9) || chr(13)) AS f2,
         trim(p[3], ' ' || chr(9) || chr(13)) AS f3, trim(p[4], ' ' || chr(9) || chr(13)) AS f4,
         trim(p[5], ' ' || chr(9) || chr(13)) AS f5, trim(p[6], ' ' || chr(9) || chr(13)) AS f6,
         trim(p[7], ' ' || chr(9) || chr(13)) AS f7
  FROM parts
),
classified AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(line, '[ \t\n\r\f\x0B]*') THEN 'blank'
      WHEN n < 7 THEN 'rejected'
      WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) THEN 'rejected'
      WHEN NOT (regexp_full_match(f2, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f4, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f5, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f6, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND regexp_full_match(f7, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'rejected'
      WHEN NOT (coalesce(isfinite(TRY_CAST(f2 AS DOUBLE)), false) AND coalesce(isfinite(TRY_CAST(f3 AS DOUBLE)), false)
            AND coalesce(isfinite(TRY_CAST(f4 AS DOUBLE)), false) AND coalesce(isfinite(TRY_CAST(f5 AS DOUBLE)), false)
            AND coalesce(isfinite(TRY_CAST(f6 AS DOUBLE)), false) AND coalesce(isfinite(TRY_CAST(f7 AS DOUBLE)), false))
        THEN 'rejected'
      ELSE 'accepted'
    END AS status
  FROM fields
)"""

CSV_READINGS_SQL = f"""WITH {TELEMETRY_LINES_CTE}
SELECT file_name, line_no, CAST(f1 AS BIGINT) AS driver_id, CAST(f2 AS DOUBLE) AS lat,
       CAST(f3 AS DOUBLE) AS lng, CAST(f4 AS DOUBLE) AS acc_x, CAST(f5 AS DOUBLE) AS acc_y,
       CAST(f6 AS DOUBLE) AS pitch, CAST(f7 AS DOUBLE) AS roll, file_time AS event_time
FROM classified WHERE status = 'accepted'"""

INGEST_FILE_REPORT_SQL = f"""WITH {TELEMETRY_LINES_CTE}
SELECT file_name, max(file_time) AS file_time, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected
FROM classified GROUP BY file_name"""

LOG_ROUND_TRIP_SQL = """
SELECT 'incident' AS log, driver_id, incident_type, NULL::FLOAT AS score, ts FROM incident_log
UNION ALL
SELECT 'score', driver_id, NULL::VARCHAR, score, ts FROM score_log"""

DRIVER_PROFILE_SQL = """
WITH ids AS (
  SELECT driver_id FROM drivers UNION SELECT driver_id FROM sensor_readings
  UNION SELECT driver_id FROM incident_log UNION SELECT driver_id FROM score_log)
SELECT i.driver_id,
       CASE WHEN d.driver_id IS NULL THEN 'n/a' ELSE d.name END AS driver_name,
       CASE WHEN d.driver_id IS NULL THEN 'n/a' ELSE d.phone_number END AS driver_phone,
       coalesce(d.average_rating::DOUBLE, 0.0) AS driver_score
FROM ids i LEFT JOIN drivers d ON i.driver_id = d.driver_id
WHERE i.driver_id IS NOT NULL"""

INCIDENT_COUNTS_SQL = """
SELECT driver_id, incident_type, count(*) AS n_incidents
FROM (SELECT DISTINCT * FROM incident_log) GROUP BY ALL"""

INCIDENT_MIX_SQL = """
WITH c AS (SELECT driver_id, incident_type, count(*) AS n
           FROM (SELECT DISTINCT * FROM incident_log) GROUP BY ALL),
s AS (SELECT driver_id, incident_type AS name,
             floor(100.0 * n / sum(n) OVER (PARTITION BY driver_id))::DOUBLE AS value FROM c),
ids AS (SELECT driver_id FROM drivers UNION SELECT driver_id FROM incident_log)
SELECT * FROM s
UNION ALL
SELECT i.driver_id, 'other', 100 - coalesce(t.total, 0)
FROM ids i LEFT JOIN (SELECT driver_id, sum(value) AS total FROM s GROUP BY 1) t USING (driver_id)
WHERE coalesce(t.total, 0) < 100"""

INCIDENT_TIMELINE_SQL = """
WITH i AS (SELECT DISTINCT * FROM incident_log), s AS (SELECT DISTINCT * FROM score_log),
pairs AS (
  SELECT i.driver_id, CAST((epoch_us(i.ts) // 60000000) % 60 AS INTEGER) AS minute, s.score
  FROM i JOIN s ON i.driver_id = s.driver_id
   AND (epoch_us(i.ts) // 60000000) % 60 = (epoch_us(s.ts) // 60000000) % 60),
agg AS (SELECT driver_id, minute, count(*) AS incident_count, CAST(floor(max(score)) AS INTEGER) AS score
        FROM pairs GROUP BY ALL),
inc AS (SELECT driver_id, CAST((epoch_us(ts) // 60000000) % 60 AS INTEGER) AS minute, count(*) AS n_incidents
        FROM i GROUP BY ALL)
SELECT a.driver_id, a.minute, a.minute % 24 + 1 AS hour, a.incident_count, a.score, n.n_incidents
FROM agg a JOIN inc n USING (driver_id, minute)
QUALIFY row_number() OVER (PARTITION BY a.driver_id ORDER BY a.minute) <= 25"""

HOURLY_BEST_SCORE_SQL = """
SELECT driver_id, CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER) AS hour, max(score) AS best_score
FROM score_log GROUP BY ALL"""

FLEET_INCIDENT_MIX_SQL = """
WITH i AS (SELECT DISTINCT * FROM incident_log)
SELECT incident_type, count(*) AS n_incidents, count(DISTINCT driver_id) AS n_drivers,
       100.0 * count(*) / (SELECT count(*) FROM i) AS share_pct
FROM i GROUP BY incident_type"""

HOURLY_INCIDENT_PROFILE_SQL = """
SELECT CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER) AS hour, incident_type,
       count(*) AS n_incidents, count(DISTINCT driver_id) AS n_drivers
FROM (SELECT DISTINCT * FROM incident_log) GROUP BY ALL"""

TRAINING_SET_SQL = """
SELECT driver_id::DOUBLE AS driver_id, ((epoch_us(ts) // 60000000) % 60)::DOUBLE AS hour,
       floor(score + 0.5)::DOUBLE AS score
FROM (SELECT DISTINCT * FROM score_log)"""

MODEL_METRICS_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}), p AS (SELECT score AS label, 800 + hour AS prediction FROM t)
SELECT count(*) AS n, avg((prediction - label) ^ 2) AS mse,
       1 - sum((prediction - label) ^ 2) / sum((label - (SELECT avg(label) FROM p)) ^ 2) AS r2,
       avg((prediction - (SELECT avg(label) FROM p)) ^ 2) AS explained_variance
FROM p"""

FORECAST_GRID_SQL = """
WITH last AS (SELECT driver_id, max(CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER)) AS last
              FROM score_log GROUP BY driver_id)
SELECT driver_id, CAST(unnest(range(last + 1, 25)) AS INTEGER) AS hour FROM last"""

OCR_TEXT_SQL = """
WITH r AS (SELECT DISTINCT image_id, response FROM ocr_responses),
j AS (SELECT image_id, CASE WHEN json_valid(response)
                            THEN json_extract(response, '$.responses[0].fullTextAnnotation.text') END AS t
      FROM r)
SELECT image_id, CASE WHEN json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') END AS text FROM j"""

PLATE_TEXT_SQL = f"""
WITH o AS ({OCR_TEXT_SQL})
SELECT image_id,
       list_filter(string_split(text, chr(10)),
                   lambda x: regexp_matches(x, '(?s)^[A-Za-z0-9].+[0-9]{{4}}\\z'))[-1] AS plate_text
FROM o"""

PLATE_FIELDS_SQL = f"""
WITH p AS ({PLATE_TEXT_SQL}), v AS (SELECT image_id, replace(plate_text, ' ', '') AS vehicle_num
                                  FROM p WHERE plate_text IS NOT NULL)
SELECT image_id, left(vehicle_num, 2) AS car_reg_state, right(vehicle_num, 4) AS car_reg_num, vehicle_num
FROM v"""


DRIVER_SESSION_REPORT_SQL = f"""WITH {WINDOW_FLAGS_CTE},
gaps AS (
  SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY driver_id ORDER BY event_time) AS gap
  FROM v
), placed AS (
  SELECT *, sum(CASE WHEN gap > 600000000 THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY event_time) AS trip
  FROM gaps
), steps AS (
  SELECT driver_id, trip, radians(lat) AS y, radians(lng) AS x,
         lag(radians(lat)) OVER w AS y0, lag(radians(lng)) OVER w AS x0
  FROM placed WHERE NOT (lat = 0 AND lng = 0)
  WINDOW w AS (PARTITION BY driver_id, trip ORDER BY event_time, lat, lng)
), km AS (
  SELECT driver_id, trip, sum(12742.0::DOUBLE * asin(sqrt(least(1.0::DOUBLE,
           pow(sin((y - y0) / 2), 2) + cos(y) * cos(y0) * pow(sin((x - x0) / 2), 2))))) AS km
  FROM steps WHERE y0 IS NOT NULL GROUP BY ALL
), trips AS (
  SELECT driver_id, trip, min(event_time) AS trip_start, max(event_time) AS trip_end,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0::DOUBLE AS duration_s
  FROM placed GROUP BY ALL
), windows AS (
  SELECT DISTINCT driver_id, trip,
         to_timestamp((epoch_us(event_time) - epoch_us(event_time) % 5000000) // 1000000) AS window_start
  FROM placed
), manoeuvres AS (
  SELECT driver_id, trip,
         sum(is_ha::BIGINT + is_hd::BIGINT + is_slt::BIGINT + is_srt::BIGINT + is_slc::BIGINT)::BIGINT AS n
  FROM windows JOIN flags USING (driver_id, window_start) GROUP BY ALL
)
SELECT driver_id, trip_start, trip_end, duration_s, coalesce(km, 0) AS distance_km, n AS n_manoeuvres,
       CASE WHEN duration_s > 0 THEN n / (duration_s / 3600) END AS manoeuvres_per_hour
FROM trips JOIN manoeuvres USING (driver_id, trip) LEFT JOIN km USING (driver_id, trip)"""

WEEKLY_DRIVER_SCORES_SQL = f"""WITH {WINDOW_FLAGS_CTE},
weekly AS (
  SELECT driver_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week, count(*) AS n_windows,
         1000.0::DOUBLE - (100.0::DOUBLE * (count(*) FILTER (is_ha) / count(*)::DOUBLE)
           + 100.0::DOUBLE * (count(*) FILTER (is_hd) / count(*)::DOUBLE)
           + 100.0::DOUBLE * ((count(*) FILTER (is_slt) + count(*) FILTER (is_srt) + count(*) FILTER (is_slc))
                              / count(*)::DOUBLE)) AS week_score
  FROM flags GROUP BY ALL
)
SELECT *, lag(week_score) OVER (PARTITION BY driver_id ORDER BY week) AS previous_score FROM weekly"""

ROAD_RISK_MAP_SQL = f"""WITH {WINDOW_FLAGS_CTE},
counted AS (
  SELECT *, is_ha::INT + is_hd::INT + is_slt::INT + is_srt::INT + is_slc::INT AS n FROM flags
), habits AS (
  SELECT *, avg(n) OVER (PARTITION BY driver_id) AS usual FROM counted
)
SELECT CAST(floor(lat * 100.0::DOUBLE) AS BIGINT) AS cell_lat, CAST(floor(lng * 100.0::DOUBLE) AS BIGINT) AS cell_lng,
       count(*) AS n_windows, count(DISTINCT driver_id) AS n_drivers, sum(n)::BIGINT AS n_manoeuvres,
       sum(usual) AS expected, CASE WHEN sum(usual) > 0 THEN sum(n) / sum(usual) END AS risk_ratio
FROM habits GROUP BY 1, 2"""

VEHICLE_SIGHTINGS_SQL = f"""WITH plates AS ({PLATE_FIELDS_SQL})
SELECT upper(regexp_replace(vehicle_num, '[^A-Za-z0-9]', '', 'g')) AS vehicle, count(*) AS n_sightings,
       count(DISTINCT epoch_us(captured_at) // 86400000000) AS n_days,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM plates JOIN (SELECT DISTINCT image_id, captured_at FROM ocr_responses) USING (image_id) GROUP BY 1"""

COMPACT_LOG_TABLES_SQL = """
SELECT 'incident' AS log, CAST(ts AS DATE) AS day, count(*) AS n_before,
       count(DISTINCT (driver_id, incident_type, ts)) AS n_after FROM incident_log GROUP BY 2
UNION ALL
SELECT 'score', CAST(ts AS DATE), count(*), count(DISTINCT (driver_id, score, ts)) FROM score_log GROUP BY 2"""

ERASE_DRIVER_DATA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) FILTER ({theirs}) AS n_removed, "
    f"count(*) - count(*) FILTER ({theirs}) AS n_kept FROM {table}"
    for table, theirs in [
        *((t, "driver_id = 100042") for t in ("sensor_readings", "drivers", "driver_counters", "incident_log", "score_log")),
        ("telemetry_lines", r"regexp_matches(line, '^[ \t\r]*[+]?0*100042([.]0+)?[ \t\r]*(,|$)')")])


_RATING_STEP = "floor(floor(CAST(CAST(r AS FLOAT) + CAST(s AS FLOAT) AS DOUBLE) + 0.5) / 2)"

CONTINUE_SCORING_RUN_SQL = f"""WITH {scored_windows_cte(True)},
new_scores AS (SELECT driver_id, list(score ORDER BY window_start) AS s, count_if(score < 950) AS n_rash FROM scored GROUP BY driver_id),
totals AS (SELECT driver_id, max(total) AS total, arg_max(score, window_start) AS score FROM scored GROUP BY driver_id),
stored AS (SELECT driver_id, total, CASE WHEN total > 0 THEN 1000.0::DOUBLE - (100.0::DOUBLE * (cnt_ha::DOUBLE / total) + 100.0::DOUBLE * (cnt_hd::DOUBLE / total)
                  + 100.0::DOUBLE * ((cnt_slt + cnt_srt + cnt_slc)::DOUBLE / total)) END AS score FROM driver_counters),
incidents AS (SELECT driver_id, count(*) AS n FROM (SELECT driver_id FROM incident_log UNION ALL SELECT driver_id FROM ({INCIDENT_ROWS_SQL})) GROUP BY driver_id),
logged AS (SELECT driver_id, count(*) AS n FROM score_log GROUP BY driver_id),
ids AS (SELECT driver_id FROM drivers UNION SELECT driver_id FROM driver_counters UNION SELECT driver_id FROM scored
        UNION SELECT driver_id FROM incident_log UNION SELECT driver_id FROM score_log)
SELECT ids.driver_id, coalesce(t.total, c.total, 0) AS total, CASE WHEN t.total IS NULL THEN c.score ELSE t.score END AS score,
       CAST(CASE WHEN n.s IS NULL OR NOT isfinite(d.average_rating) THEN d.average_rating
            ELSE list_reduce(list_prepend(CAST(d.average_rating AS DOUBLE), n.s), lambda r, s: {_RATING_STEP}) END AS FLOAT) AS average_rating,
       coalesce(i.n, 0) AS n_incidents, coalesce(l.n, 0) + coalesce(n.n_rash, 0) AS n_scores
FROM ids LEFT JOIN totals t USING (driver_id) LEFT JOIN stored c USING (driver_id) LEFT JOIN drivers d USING (driver_id)
LEFT JOIN new_scores n USING (driver_id) LEFT JOIN incidents i USING (driver_id) LEFT JOIN logged l USING (driver_id)
WHERE ids.driver_id IS NOT NULL"""


_NEW_DAY = "(SELECT date_trunc('day', greatest((SELECT max(ts) FROM incident_log), (SELECT max(ts) FROM score_log))))"


def _reports_before(condition: str) -> str:
    """All entries of the three maintained reports over log rows that meet a condition."""
    logs = f"WITH incident_log AS (SELECT * FROM all_incidents WHERE {condition}), score_log AS (SELECT * FROM all_scores WHERE {condition})"
    return f"""({logs}
  SELECT 'incident_counts' AS report, driver_id, incident_type AS item, n_incidents::DOUBLE AS v FROM ({INCIDENT_COUNTS_SQL})
  UNION ALL SELECT 'hourly_best_score', driver_id, hour::VARCHAR, best_score::DOUBLE FROM ({HOURLY_BEST_SCORE_SQL})
  UNION ALL SELECT 'incident_timeline', driver_id, minute::VARCHAR, incident_count::DOUBLE FROM ({INCIDENT_TIMELINE_SQL}))"""


REFRESH_REPORT_TABLES_SQL = f"""WITH all_incidents AS (SELECT * FROM incident_log), all_scores AS (SELECT * FROM score_log),
cut AS MATERIALIZED (SELECT {_NEW_DAY} AS new_from)
SELECT report, driver_id, item, o.v AS old_value, n.v AS new_value
FROM {_reports_before("ts < (SELECT new_from FROM cut)")} o FULL JOIN {_reports_before("true")} n USING (report, driver_id, item)
WHERE o.v IS DISTINCT FROM n.v"""


ALERT_EPISODES_SQL = f"""WITH {scored_windows_cte(False)},
steps AS (SELECT *, score < 950 AS rash, lag(score < 950) OVER (PARTITION BY driver_id ORDER BY window_start) AS was FROM scored),
runs AS (SELECT *, sum((was IS DISTINCT FROM rash)::BIGINT) OVER (PARTITION BY driver_id ORDER BY window_start) AS run FROM steps),
whole AS (SELECT driver_id, run, bool_and(rash) AS rash, min(window_start) AS started_at, count(*) AS n_alerts, min(score) AS lowest_score,
                 arg_min(lat, window_start) AS lat, arg_min(lng, window_start) AS lng FROM runs GROUP BY driver_id, run)
SELECT driver_id, started_at, (SELECT min(started_at) FROM whole n WHERE n.driver_id = w.driver_id AND n.run = w.run + 1) AS ended_at,
       n_alerts, lowest_score, lat, lng FROM whole w WHERE rash"""

THRESHOLD_WHAT_IF_SQL = f"""WITH {WINDOW_STATS_CTE},
f AS (SELECT unnest([0.75, 1.0, 1.25])::DOUBLE AS factor),
flags AS (
  SELECT factor, driver_id, window_start,
         (avg_pitch < -0.14::DOUBLE * factor AND avg_acc_y > 0.38::DOUBLE * factor)::BIGINT AS ha,
         (avg_pitch > 0.25::DOUBLE * factor AND avg_acc_y < -1.0::DOUBLE * factor)::BIGINT AS hd,
         (avg_roll > 0.3::DOUBLE * factor AND avg_acc_x < -1.5::DOUBLE * factor)::BIGINT AS slt,
         (avg_roll < -0.3::DOUBLE * factor AND avg_acc_x > 1.5::DOUBLE * factor)::BIGINT AS srt,
         (max_roll - min_roll > 0.3::DOUBLE * factor AND max_acc_x - min_acc_x > 1.5::DOUBLE * factor)::BIGINT AS slc
  FROM stats CROSS JOIN f),
scored AS (
  SELECT *, 1000 - (100 * (sum(ha) OVER w / count(*) OVER w) + 100 * (sum(hd) OVER w / count(*) OVER w)
                    + 100 * ((sum(slt) OVER w + sum(srt) OVER w + sum(slc) OVER w) / count(*) OVER w)) < 950 AS rash,
         row_number() OVER (PARTITION BY factor, driver_id ORDER BY window_start DESC) = 1 AS newest
  FROM flags WINDOW w AS (PARTITION BY factor, driver_id ORDER BY window_start))
SELECT factor, sum(ha) AS n_ha, sum(hd) AS n_hd, sum(slt) AS n_slt, sum(srt) AS n_srt, sum(slc) AS n_slc,
       count_if(rash) AS n_alerts, count_if(rash AND newest) AS n_rash_drivers FROM scored GROUP BY factor"""

_KM = """12742.0::DOUBLE * asin(sqrt(least(1.0::DOUBLE, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
         + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2))))"""

TRAFFIC_CONDITIONS_SQL = f"""WITH v AS (SELECT * FROM ({VALID_READINGS_SQL}) WHERE NOT (lat = 0 AND lng = 0)),
steps AS (SELECT *, {{'lat': lat, 'lng': lng}} AS here, lag({{'lat': lat, 'lng': lng}}) OVER w AS before,
                 (epoch_us(event_time) - lag(epoch_us(event_time)) OVER w) / 1000000.0::DOUBLE AS s
          FROM v WINDOW w AS (PARTITION BY driver_id ORDER BY event_time, lat, lng)),
hops AS (SELECT *, CASE WHEN s > 0 AND s <= 10 THEN {_KM.format(a="before", b="here")} END AS km FROM steps),
cells AS (SELECT floor(lat * 100)::BIGINT AS cell_lat, floor(lng * 100)::BIGINT AS cell_lng, (epoch_us(event_time) // 3600000000 % 24)::INTEGER AS hour,
                 count(DISTINCT (driver_id, epoch_us(event_time) // 86400000000)) AS n_vehicles,
                 sum(km) FILTER (km * 3600 <= s * 250) / (sum(s) FILTER (km * 3600 <= s * 250) / 3600) AS speed_kmh
          FROM hops GROUP BY ALL)
SELECT cell_lat, cell_lng, hour, n_vehicles, floor(10 * n_vehicles / max(n_vehicles) OVER () + 0.5)::INTEGER AS density_score, speed_kmh FROM cells"""

SHARED_DRIVER_IDS_SQL = f"""WITH {scored_windows_cte(False)},
placed AS (SELECT DISTINCT driver_id, lat, lng, to_timestamp((epoch_us(event_time) - epoch_us(event_time) % 5000000) // 1000000) AS window_start
           FROM v WHERE NOT (lat = 0 AND lng = 0)),
apart AS (SELECT DISTINCT driver_id, window_start, true AS mixed FROM placed a JOIN placed b USING (driver_id, window_start) WHERE {_KM.format(a="a", b="b")} > 1),
marked AS (SELECT scored.*, coalesce(mixed, false) AS mixed FROM scored LEFT JOIN apart USING (driver_id, window_start))
SELECT driver_id, count(*) AS n_windows, count_if(mixed) AS n_mixed, min(window_start) FILTER (mixed) AS first_mixed, max(window_start) FILTER (mixed) AS last_mixed,
       arg_max(score, window_start) AS score,
       CASE WHEN count_if(NOT mixed) > 0 THEN 1000 - 100.0::DOUBLE * sum(is_ha::INT + is_hd::INT + is_slt::INT + is_srt::INT + is_slc::INT) FILTER (NOT mixed) / count_if(NOT mixed) END AS clean_score
FROM marked GROUP BY driver_id"""


def all_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "alert_episodes": ALERT_EPISODES_SQL,
        "threshold_what_if": THRESHOLD_WHAT_IF_SQL,
        "traffic_conditions": TRAFFIC_CONDITIONS_SQL,
        "shared_driver_ids": SHARED_DRIVER_IDS_SQL,
        "continue_scoring_run": CONTINUE_SCORING_RUN_SQL,
        "refresh_report_tables": REFRESH_REPORT_TABLES_SQL,
        "valid_readings": VALID_READINGS_SQL,
        "window_stats": WINDOW_STATS_SQL,
        "hard_acceleration": HARD_ACCELERATION_SQL,
        "hard_deceleration": HARD_DECELERATION_SQL,
        "sharp_left_turn": SHARP_LEFT_TURN_SQL,
        "sharp_right_turn": SHARP_RIGHT_TURN_SQL,
        "sharp_lane_change": SHARP_LANE_CHANGE_SQL,
        "window_flags": WINDOW_FLAGS_SQL,
        "sql_functions": FLAGS_THROUGH_SQL_FUNCTIONS_SQL,
        "incident_rows": INCIDENT_ROWS_SQL,
        "running_counters": RUNNING_COUNTERS_SQL,
        "penalties": PENALTIES_SQL,
        "safety_score": SAFETY_SCORE_SQL,
        "current_scores": CURRENT_SCORES_SQL,
        "score_backfill": SCORE_BACKFILL_SQL,
        "rash_scores": RASH_SCORES_SQL,
        "alert_messages": ALERT_MESSAGES_SQL,
        "incremental_counters": INCREMENTAL_COUNTERS_SQL,
        "driver_state_snapshot": DRIVER_STATE_SNAPSHOT_SQL,
        "fleet_daily_summary": FLEET_DAILY_SUMMARY_SQL,
        "driver_daily_summary": DRIVER_DAILY_SUMMARY_SQL,
        "riskiest_drivers_topk": RISKIEST_DRIVERS_TOPK_SQL,
        "score_band_histogram": SCORE_BAND_HISTOGRAM_SQL,
        "alert_hotspots": ALERT_HOTSPOTS_SQL,
        "unknown_drivers": UNKNOWN_DRIVERS_SQL,
        "csv_readings": CSV_READINGS_SQL,
        "ingest_file_report": INGEST_FILE_REPORT_SQL,
        "log_round_trip": LOG_ROUND_TRIP_SQL,
        "driver_profile": DRIVER_PROFILE_SQL,
        "incident_counts": INCIDENT_COUNTS_SQL,
        "incident_mix": INCIDENT_MIX_SQL,
        "incident_timeline": INCIDENT_TIMELINE_SQL,
        "hourly_best_score": HOURLY_BEST_SCORE_SQL,
        "fleet_incident_mix": FLEET_INCIDENT_MIX_SQL,
        "hourly_incident_profile": HOURLY_INCIDENT_PROFILE_SQL,
        "training_set": TRAINING_SET_SQL,
        "model_metrics": MODEL_METRICS_SQL,
        "forecast_grid": FORECAST_GRID_SQL,
        "ocr_text": OCR_TEXT_SQL,
        "plate_text": PLATE_TEXT_SQL,
        "plate_fields": PLATE_FIELDS_SQL,
        "capture_plate_reports": PLATE_FIELDS_SQL,
        "driver_session_report": DRIVER_SESSION_REPORT_SQL,
        "weekly_driver_scores": WEEKLY_DRIVER_SCORES_SQL,
        "road_risk_map": ROAD_RISK_MAP_SQL,
        "vehicle_sightings": VEHICLE_SIGHTINGS_SQL,
        "compact_log_tables": COMPACT_LOG_TABLES_SQL,
        "erase_driver_data": ERASE_DRIVER_DATA_SQL,
    }
