"""Reference SQL (DuckDB dialect) stating what each query returns, over the input tables
registered as views under their own names (readings, alias_rules, export_lines, ...).

These are straightforward single-machine formulations used to test the Spark jobs;
they are not used by the jobs themselves. Percentages and roundings use integer
arithmetic, half away from zero, as the reports define them.
"""

from __future__ import annotations

# White-space trimming and parsing helpers, as SQL macros-by-text.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_NUM_RE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_TS_RE = "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _num(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, {_NUM_RE}) THEN TRY_CAST({t} AS DOUBLE) END"


def _ts(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, {_TS_RE.format()}) "
        f"THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
    )


def _pct(num: str, den: str, scale: int = 100) -> str:
    """scale*num/den rounded half away from zero to 1 decimal (num >= 0, den > 0)."""
    return f"CASE WHEN ({den}) > 0 THEN ((2 * 10 * {scale} * ({num}) + ({den})) // (2 * ({den}))) / 10.0 END"


def _secs(a: str, b: str) -> str:
    return f"CAST(epoch({b}) - epoch({a}) AS BIGINT)"


def _tenths(secs: str) -> str:
    return f"(2 * ({secs}) + 6) // 12"


METRIC_COLS = ("stage_ft", "flow_cfs", "precipitation_in", "h2o_temperature_c")

ALIASED_CTE = f"""
alias_pick AS (
  SELECT station_id, canonical_id, canonical_name FROM (
    SELECT s.station_id, a.canonical_id, a.canonical_name,
           row_number() OVER (PARTITION BY s.station_id ORDER BY a.priority, a.rule_id) AS rn
    FROM (SELECT DISTINCT station_id FROM readings) s
    JOIN alias_rules a ON s.station_id LIKE a.pattern
  ) WHERE rn = 1
),
aliased AS (
  SELECT coalesce(p.canonical_id, r.station_id) AS station_id,
         CASE WHEN p.canonical_id IS NOT NULL THEN p.canonical_name ELSE r.station_name END AS station_name,
         r.station_type, r.has_rain_gauge, r.timestamp, {_ts('r.timestamp')} AS ts,
         r.source_file, r.line_no, r.loaded_at,
         r.stage_ft, r.flow_cfs, r.precipitation_in, r.h2o_temperature_c, r.quality
  FROM readings r LEFT JOIN alias_pick p ON r.station_id = p.station_id
)"""

CLEAN_CTE = ALIASED_CTE + """,
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, ts, CASE WHEN ts IS NULL THEN timestamp END
      ORDER BY source_file, line_no, loaded_at) AS rn
    FROM aliased
  ) WHERE rn = 1
)"""

INTERVALS_CTE = CLEAN_CTE + f""",
intervals AS (
  SELECT station_id, station_name, station_type, ts,
         lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev_ts
  FROM clean WHERE ts IS NOT NULL
),
intervals2 AS (
  SELECT *, {_secs('prev_ts', 'ts')} AS elapsed_seconds FROM intervals
),
gaps AS (
  SELECT station_id, station_name, station_type, prev_ts AS gap_start, ts AS gap_end, elapsed_seconds,
         {_tenths('elapsed_seconds')} AS tenths,
         ({_tenths('elapsed_seconds')}) / 10.0 AS gap_minutes,
         CASE WHEN elapsed_seconds <= 7200 THEN 'short' WHEN elapsed_seconds <= 86400 THEN 'medium' ELSE 'long' END
           AS gap_class
  FROM intervals2 WHERE elapsed_seconds > 1200
)"""

TYPED_CTE = CLEAN_CTE + """,
typed AS (
  SELECT station_id, station_type, ts, """ + ", ".join(f"{_num(m)} AS {m}" for m in METRIC_COLS) + """, quality
  FROM clean WHERE ts IS NOT NULL
)"""

CLEAN_READINGS_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, station_name, station_type, has_rain_gauge, timestamp, ts, source_file, line_no, loaded_at,
       stage_ft, flow_cfs, precipitation_in, h2o_temperature_c, quality FROM clean"""

STATION_INVENTORY_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, station_type, min(station_name) AS station_name, count(*) AS n FROM clean GROUP BY 1, 2"""

DUPLICATE_TIMESTAMPS_SQL = "WITH " + ALIASED_CTE + """
SELECT station_id, timestamp, count(*) AS n FROM aliased GROUP BY 1, 2 HAVING count(*) > 1"""

STATION_BOUNDS_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, station_name, min(ts) AS first_reading, max(ts) AS last_reading, count(*) AS actual_readings
FROM clean GROUP BY 1, 2"""

_COMPLETENESS_BODY = CLEAN_CTE + f""",
bounds AS (
  SELECT station_id, station_name, min(ts) AS first_reading, max(ts) AS last_reading, count(*) AS actual_readings
  FROM clean GROUP BY 1, 2
),
comp AS (
  SELECT *, {_secs('first_reading', 'last_reading')} // 900 AS expected_readings FROM bounds
)"""

COMPLETENESS_SQL = "WITH " + _COMPLETENESS_BODY + f"""
SELECT station_id, station_name, first_reading, last_reading, actual_readings, expected_readings,
       {_pct('actual_readings', 'expected_readings')} AS pct_complete FROM comp"""

COMPLETENESS_INCLUSIVE_SQL = "WITH " + _COMPLETENESS_BODY + f"""
SELECT station_id, station_name, actual_readings, expected_readings + 1 AS expected_readings,
       {_pct('actual_readings', 'expected_readings + 1')} AS pct_complete FROM comp"""

WORST_COMPLETENESS_RANKING_SQL = "WITH " + _COMPLETENESS_BODY + f""",
c2 AS (SELECT *, {_pct('actual_readings', 'expected_readings')} AS pct_complete FROM comp)
SELECT CAST(row_number() OVER (ORDER BY pct_complete ASC NULLS FIRST, station_id, station_name) AS INTEGER) AS rank,
       station_id, station_name, first_reading, last_reading, actual_readings, expected_readings, pct_complete
FROM c2"""

READING_INTERVALS_SQL = "WITH " + INTERVALS_CTE + """
SELECT station_id, ts, prev_ts, elapsed_seconds FROM intervals2"""

DETECT_GAPS_SQL = "WITH " + INTERVALS_CTE + """
SELECT station_id, station_name, gap_start, gap_end, gap_minutes FROM gaps"""

CLASSIFY_GAPS_SQL = "WITH " + INTERVALS_CTE + """
SELECT station_id, station_name, gap_start, gap_end, gap_minutes, gap_class FROM gaps"""

_SCORE = """
SELECT station_id, station_name, count(*) AS num_gaps,
       CAST((2 * sum(tenths) + 10) // 20 AS DOUBLE) AS total_missing_minutes,
       ((2 * sum(tenths) + 60) // 120) / 10.0 AS total_missing_hours,
       CAST((2 * max(tenths) + 10) // 20 AS DOUBLE) AS longest_gap_minutes
FROM gaps GROUP BY 1, 2"""

GAP_SCORECARD_SQL = "WITH " + INTERVALS_CTE + _SCORE

WORST_GAP_RANKING_SQL = "WITH " + INTERVALS_CTE + ", score AS (" + _SCORE + """)
SELECT CAST(row_number() OVER (ORDER BY total_missing_minutes DESC, station_id, station_name) AS INTEGER) AS rank, *
FROM score"""

LONGEST_GAPS_SQL = "WITH " + INTERVALS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY gap_minutes DESC, station_id, gap_start) AS INTEGER) AS rank,
       station_id, station_name, gap_start, gap_end, gap_minutes
FROM gaps ORDER BY gap_minutes DESC, station_id, gap_start LIMIT 15"""

METRIC_BLANK_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, station_name, count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce(stage_ft, '') = '') AS blank_stage,
       count(*) FILTER (WHERE coalesce(flow_cfs, '') = '') AS blank_flow,
       count(*) FILTER (WHERE coalesce(precipitation_in, '') = '') AS blank_precip,
       count(*) FILTER (WHERE coalesce(h2o_temperature_c, '') = '') AS blank_temp
FROM clean GROUP BY 1, 2"""

DEDUP_AUDIT_SQL = "WITH " + CLEAN_CTE + """
SELECT (SELECT count(*) FROM readings) AS rows_before, (SELECT count(*) FROM clean) AS rows_after,
       (SELECT count(*) FROM readings) - (SELECT count(*) FROM clean) AS rows_removed"""

GAP_DISTRIBUTION_SQL = "WITH " + INTERVALS_CTE + f""",
per AS (SELECT gap_class, count(*) AS num_gaps, sum(tenths) AS t FROM gaps GROUP BY 1)
SELECT gap_class, num_gaps, {_pct('num_gaps', '(SELECT sum(num_gaps) FROM per)')} AS pct_of_gaps,
       t / 10.0 AS total_minutes, {_pct('t', '(SELECT sum(t) FROM per)')} AS pct_of_minutes
FROM per"""

INTERVAL_HISTOGRAM_SQL = "WITH " + INTERVALS_CTE + """
SELECT (2 * elapsed_seconds + 60) // 120 AS interval_minutes, elapsed_seconds > 1200 AS is_gap, count(*) AS n
FROM intervals2 WHERE elapsed_seconds IS NOT NULL GROUP BY 1, 2"""

GAP_SCORECARD_WITH_COMPLETENESS_SQL = "WITH " + INTERVALS_CTE + ", score AS (" + _SCORE + f"""),
bounds AS (
  SELECT station_id, station_name, count(*) AS actual_readings,
         {_secs('min(ts)', 'max(ts)')} // 900 AS expected_readings
  FROM clean GROUP BY 1, 2
)
SELECT s.*, {_pct('b.actual_readings', 'b.expected_readings')} AS pct_complete
FROM score s LEFT JOIN bounds b USING (station_id, station_name)"""

STATION_GAP_CLASSES_SQL = "WITH " + INTERVALS_CTE + f""",
per AS (SELECT station_id, station_name, gap_class, count(*) AS num_gaps, sum(tenths) AS t, max(tenths) AS m
        FROM gaps GROUP BY 1, 2, 3)
SELECT station_id, station_name, gap_class, num_gaps, t / 10.0 AS total_minutes, m / 10.0 AS longest_minutes,
       {_pct('t', 'sum(t) OVER (PARTITION BY station_id, station_name)')} AS pct_of_station_minutes
FROM per"""

GAP_HOUR_PROFILE_SQL = "WITH " + INTERVALS_CTE + """
SELECT CAST(hour(gap_start) AS INTEGER) AS hour_of_day, gap_class, count(*) AS num_gaps,
       count(DISTINCT station_id) AS stations
FROM gaps GROUP BY 1, 2"""

MONTHLY_MISSING_HOURS_SQL = "WITH " + INTERVALS_CTE + """
SELECT station_id, CAST(date_trunc('month', gap_start) AS DATE) AS month, count(*) AS num_gaps,
       ((2 * sum(tenths) + 60) // 120) / 10.0 AS missing_hours
FROM gaps GROUP BY 1, 2"""

TYPED_READINGS_SQL = "WITH " + TYPED_CTE + """
SELECT * FROM typed"""

VALIDATE_READINGS_SQL = f"""
WITH v AS (
  SELECT source_file, line_no, station_id, timestamp,
         ({_ts('timestamp')}) IS NULL AS bad_ts,
         """ + " OR ".join(
    f"({m} IS NOT NULL AND {m} <> '' AND NOT regexp_full_match({_trim(m)}, {_NUM_RE}))" for m in METRIC_COLS
) + """ AS bad_num
  FROM readings
)
SELECT source_file, line_no, station_id, timestamp,
       list_filter([CASE WHEN bad_ts THEN 'bad_timestamp' END, CASE WHEN bad_num THEN 'bad_number' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM v WHERE bad_ts OR bad_num"""

QUALITY_FLAG_COUNTS_SQL = "WITH " + CLEAN_CTE + f""",
per AS (SELECT station_id, quality, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT station_id, quality, n, {_pct('n', 'sum(n) OVER (PARTITION BY station_id)')} AS pct FROM per"""

STATION_TYPE_CONFLICTS_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, list_sort(list_distinct(list(station_type))) AS types,
       list_sort(list_distinct(list(station_name))) AS names, count(*) AS rows
FROM clean GROUP BY 1
HAVING count(DISTINCT station_type) > 1 OR count(DISTINCT station_name) > 1"""

STATION_DIRECTORY_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, min(station_name) AS station_name, list_sort(list_distinct(list(station_type))) AS station_types,
       max(has_rain_gauge) AS has_rain_gauge, list_sort(list_distinct(list(source_file))) AS source_files,
       min(ts) AS first_reading, max(ts) AS last_reading, count(*) AS rows
FROM clean GROUP BY 1"""

_INTERP_BODY = TYPED_CTE + f""",
t2 AS (
  SELECT *, lag(ts) OVER w AS prev_ts, """ + ", ".join(f"lag({m}) OVER w AS p_{m}" for m in METRIC_COLS) + f"""
  FROM typed WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
short AS (SELECT *, {_secs('prev_ts', 'ts')} AS g FROM t2),
filled AS (
  SELECT station_id, prev_ts + to_seconds(k * 900) AS ts, """ + ", ".join(
    f"p_{m} + ({m} - p_{m}) * (k * 900) / g AS {m}" for m in METRIC_COLS
) + """, true AS is_interpolated
  FROM short, range(1, 8) r(k)
  WHERE g > 1200 AND g <= 7200 AND k * 900 < g
),
interp AS (
  SELECT station_id, ts, """ + ", ".join(METRIC_COLS) + """, false AS is_interpolated FROM typed
  UNION ALL SELECT * FROM filled
)"""

INTERPOLATE_SHORT_GAPS_SQL = "WITH " + _INTERP_BODY + """
SELECT * FROM interp"""

_EXCLUDED_BODY = INTERVALS_CTE + """,
ex_days AS (
  SELECT g.station_id, CAST(d.day AS DATE) AS day, g.gap_class
  FROM gaps g, LATERAL (
    SELECT unnest(generate_series(CAST(g.gap_start + INTERVAL 900 SECOND AS DATE),
                                  CAST(g.gap_start + to_seconds(((g.elapsed_seconds - 1) // 900) * 900) AS DATE),
                                  INTERVAL 1 DAY)) AS day
  ) d
  WHERE g.gap_class IN ('medium', 'long')
),
excluded AS (
  SELECT station_id, day, CASE WHEN bool_or(gap_class = 'long') THEN 'long' ELSE 'medium' END AS reason
  FROM ex_days GROUP BY 1, 2
)"""

EXCLUDED_DAYS_SQL = "WITH " + _EXCLUDED_BODY + """
SELECT * FROM excluded"""

OUTAGE_LOG_SQL = "WITH " + INTERVALS_CTE + """
SELECT station_id, station_name, gap_start, gap_end, gap_minutes,
       count(*) OVER (PARTITION BY station_id) AS station_outages,
       ((2 * sum(tenths) OVER (PARTITION BY station_id) + 60) // 120) / 10.0 AS station_outage_hours
FROM gaps WHERE gap_class = 'long'"""

MONTHLY_COMPLETENESS_SQL = "WITH " + CLEAN_CTE + f""",
span AS (SELECT station_id, CAST(min(ts) AS DATE) AS a, CAST(max(ts) AS DATE) AS b FROM clean
         WHERE ts IS NOT NULL GROUP BY 1),
days AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
exp AS (SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, 96 * count(*) AS expected_slots
        FROM days GROUP BY 1, 2),
cnt AS (SELECT station_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS readings
        FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT e.station_id, e.month, coalesce(c.readings, 0) AS readings, e.expected_slots,
       {_pct('coalesce(c.readings, 0)', 'e.expected_slots')} AS pct_complete
FROM exp e LEFT JOIN cnt c USING (station_id, month)"""

DAILY_COVERAGE_SQL = "WITH " + CLEAN_CTE + f""",
span AS (SELECT station_id, CAST(min(ts) AS DATE) AS a, CAST(max(ts) AS DATE) AS b FROM clean
         WHERE ts IS NOT NULL GROUP BY 1),
days AS (SELECT station_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
cnt AS (SELECT station_id, CAST(ts AS DATE) AS day, count(*) AS readings,
               count(DISTINCT CAST(epoch(ts) AS BIGINT) // 900) AS slots
        FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT d.station_id, d.day, coalesce(c.readings, 0) AS readings, coalesce(c.slots, 0) AS slots_covered,
       {_pct('coalesce(c.slots, 0)', '96')} AS pct_slots
FROM days d LEFT JOIN cnt c USING (station_id, day)"""

NETWORK_DAILY_AVAILABILITY_SQL = "WITH " + CLEAN_CTE + f""",
span AS (SELECT station_id, CAST(min(ts) AS DATE) AS a, CAST(max(ts) AS DATE) AS b FROM clean
         WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(a), max(b), INTERVAL 1 DAY)) AS DATE) AS day FROM span),
act AS (SELECT c.day, count(s.station_id) AS n FROM cal c LEFT JOIN span s ON c.day BETWEEN s.a AND s.b GROUP BY 1),
rep AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT station_id) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1)
SELECT a.day, a.n AS stations_active, coalesce(r.n, 0) AS stations_reporting,
       {_pct('coalesce(r.n, 0)', 'a.n')} AS pct_reporting
FROM act a LEFT JOIN rep r USING (day)"""

SIMULTANEOUS_OUTAGES_SQL = "WITH " + INTERVALS_CTE + """,
hours AS (
  SELECT g.station_id, h.hour FROM gaps g, LATERAL (
    SELECT unnest(generate_series(date_trunc('hour', g.gap_start - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                                  date_trunc('hour', g.gap_end - INTERVAL 1 HOUR), INTERVAL 1 HOUR)) AS hour) h
)
SELECT hour, count(DISTINCT station_id) AS stations_down, list_sort(list_distinct(list(station_id))) AS station_ids
FROM hours GROUP BY 1 HAVING count(DISTINCT station_id) >= 2"""

STALE_STATIONS_SQL = "WITH " + CLEAN_CTE + f""",
last AS (SELECT station_id, max(ts) AS last_reading FROM clean WHERE ts IS NOT NULL GROUP BY 1),
behind AS (SELECT station_id, last_reading,
                  {_pct(_secs('last_reading', '(SELECT max(last_reading) FROM last)'), '3600', 1)} AS hours_behind FROM last)
SELECT station_id, last_reading, hours_behind, hours_behind > 24 AS stale
FROM behind"""

OFF_GRID_SUMMARY_SQL = "WITH " + CLEAN_CTE + """,
o AS (SELECT station_id, CAST(epoch(ts) AS BIGINT) % 900 AS r FROM clean WHERE ts IS NOT NULL)
SELECT station_id, count(*) AS readings, count(*) FILTER (WHERE r > 0) AS off_grid,
       max(least(r, 900 - r)) AS max_offset_seconds
FROM o GROUP BY 1"""

YEARLY_STATION_SUMMARY_SQL = "WITH " + INTERVALS_CTE + """,
r AS (SELECT station_id, year(ts) AS year, count(*) AS readings FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2),
g AS (SELECT station_id, year(gap_start) AS year, count(*) AS num_gaps, sum(tenths) AS t, max(tenths) AS m
      FROM gaps GROUP BY 1, 2)
SELECT station_id, CAST(year AS INTEGER) AS year, coalesce(r.readings, 0) AS readings,
       coalesce(g.num_gaps, 0) AS num_gaps, coalesce(((2 * g.t + 60) // 120) / 10.0, 0.0) AS missing_hours,
       g.m / 10.0 AS longest_gap_minutes
FROM r FULL JOIN g USING (station_id, year)"""

NETWORK_SUMMARY_BY_TYPE_SQL = "WITH " + INTERVALS_CTE + """,
t AS (SELECT station_type, count(DISTINCT station_id) AS stations, count(*) AS readings FROM clean GROUP BY 1),
g AS (SELECT station_type, count(*) AS num_gaps, sum(tenths) AS tt,
             count(*) FILTER (WHERE elapsed_seconds > 86400) AS long_gaps FROM gaps GROUP BY 1)
SELECT station_type, stations, readings, coalesce(num_gaps, 0) AS num_gaps,
       coalesce(((2 * tt + 60) // 120) / 10.0, 0.0) AS missing_hours, coalesce(long_gaps, 0) AS long_gaps
FROM t LEFT JOIN g USING (station_type)"""

STATION_HEALTH_SUMMARY_SQL = "WITH " + INTERVALS_CTE + f""",
b AS (SELECT station_id, station_name, count(*) AS actual, {_secs('min(ts)', 'max(ts)')} // 900 AS expected,
             count(*) FILTER (WHERE coalesce(stage_ft, '') = '') + count(*) FILTER (WHERE coalesce(flow_cfs, '') = '')
             + count(*) FILTER (WHERE coalesce(precipitation_in, '') = '')
             + count(*) FILTER (WHERE coalesce(h2o_temperature_c, '') = '') AS blank_cells
      FROM clean GROUP BY 1, 2),
s AS (SELECT station_id, station_name, count(*) AS num_gaps, ((2 * sum(tenths) + 60) // 120) / 10.0 AS hours,
             CAST((2 * max(tenths) + 10) // 20 AS DOUBLE) AS longest FROM gaps GROUP BY 1, 2),
o AS (SELECT station_id, station_name, count(*) AS outages FROM gaps WHERE gap_class = 'long' GROUP BY 1, 2)
SELECT b.station_id, b.station_name, {_pct('b.actual', 'b.expected')} AS pct_complete,
       coalesce(s.num_gaps, 0) AS num_gaps, coalesce(s.hours, 0.0) AS total_missing_hours,
       s.longest AS longest_gap_minutes, b.blank_cells, coalesce(o.outages, 0) AS outage_count
FROM b LEFT JOIN s USING (station_id, station_name) LEFT JOIN o USING (station_id, station_name)"""

HOURLY_ROLLUP_SQL = "WITH " + TYPED_CTE + """
SELECT station_id, date_trunc('hour', ts) AS hour, count(*) AS readings, avg(stage_ft) AS stage_mean,
       avg(flow_cfs) AS flow_mean, avg(h2o_temperature_c) AS temp_mean, sum(precipitation_in) AS precip_sum
FROM typed GROUP BY 1, 2"""

MONTHLY_RAINFALL_SQL = "WITH " + TYPED_CTE + """
SELECT station_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS readings,
       sum(precipitation_in) AS precip_total, count(*) FILTER (WHERE precipitation_in > 0) AS wet_intervals,
       count(*) FILTER (WHERE precipitation_in IS NULL) AS missing_precip
FROM typed GROUP BY 1, 2"""

FLATLINE_RUNS_SQL = "WITH " + TYPED_CTE + """,
a AS (SELECT *, lag(stage_ft) OVER (PARTITION BY station_id ORDER BY ts) AS p FROM typed),
b AS (SELECT *, sum(CASE WHEN p IS NOT NULL AND p = stage_ft THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station_id ORDER BY ts) AS grp FROM a)
SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n, min(stage_ft) AS stage_ft
FROM b WHERE stage_ft IS NOT NULL GROUP BY station_id, grp HAVING count(*) >= 8"""

STAGE_SPIKES_SQL = "WITH " + TYPED_CTE + f""",
a AS (SELECT station_id, ts, stage_ft, lag(ts) OVER w AS prev_ts, lag(stage_ft) OVER w AS prev_stage
      FROM typed WHERE stage_ft IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY ts))
SELECT station_id, ts, prev_ts, stage_ft, prev_stage, stage_ft - prev_stage AS jump FROM a
WHERE prev_ts IS NOT NULL AND {_secs('prev_ts', 'ts')} <= 1200 AND abs(stage_ft - prev_stage) > 1.0"""

OUT_OF_RANGE_VALUES_SQL = "WITH " + TYPED_CTE + """,
u AS (UNPIVOT (SELECT station_id, stage_ft, flow_cfs, precipitation_in, h2o_temperature_c FROM typed)
      ON stage_ft, flow_cfs, precipitation_in, h2o_temperature_c INTO NAME metric VALUE value)
SELECT station_id, metric, count(*) AS values,
       count(*) FILTER (WHERE (metric = 'stage_ft' AND (value < -1 OR value > 50))
                           OR (metric = 'flow_cfs' AND (value < 0 OR value > 100000))
                           OR (metric = 'precipitation_in' AND (value < 0 OR value > 5))
                           OR (metric = 'h2o_temperature_c' AND (value < -5 OR value > 40))) AS out_of_range
FROM u WHERE value IS NOT NULL GROUP BY 1, 2"""

METRIC_FIRST_LAST_SQL = "WITH " + TYPED_CTE + """,
u AS (UNPIVOT (SELECT station_id, ts, stage_ft, flow_cfs, precipitation_in, h2o_temperature_c FROM typed)
      ON stage_ft, flow_cfs, precipitation_in, h2o_temperature_c INTO NAME metric VALUE value)
SELECT station_id, metric, min(ts) AS first_value_ts, max(ts) AS last_value_ts, count(*) AS n_values
FROM u WHERE value IS NOT NULL GROUP BY 1, 2"""

METRIC_BLANK_RUNS_SQL = "WITH " + CLEAN_CTE + """,
u AS (UNPIVOT (SELECT station_id, ts, coalesce(stage_ft, '') = '' AS stage_ft, coalesce(flow_cfs, '') = '' AS flow_cfs,
                      coalesce(precipitation_in, '') = '' AS precipitation_in,
                      coalesce(h2o_temperature_c, '') = '' AS h2o_temperature_c
               FROM clean WHERE ts IS NOT NULL)
      ON stage_ft, flow_cfs, precipitation_in, h2o_temperature_c INTO NAME metric VALUE blank),
a AS (SELECT *, lag(blank) OVER (PARTITION BY station_id, metric ORDER BY ts) AS p FROM u),
b AS (SELECT *, sum(CASE WHEN blank AND coalesce(p, false) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station_id, metric ORDER BY ts) AS grp FROM a)
SELECT station_id, metric, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n
FROM b WHERE blank GROUP BY station_id, metric, grp HAVING count(*) >= 4"""

LONGEST_CLEAN_STRETCH_SQL = "WITH " + INTERVALS_CTE + f""",
a AS (SELECT *, sum(CASE WHEN prev_ts IS NOT NULL AND elapsed_seconds <= 1200 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station_id ORDER BY ts) AS grp FROM intervals2),
s AS (SELECT station_id, min(ts) AS st, max(ts) AS en, count(*) AS readings FROM a GROUP BY station_id, grp),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {_secs('st', 'en')} DESC, st) AS rn FROM s)
SELECT station_id, st AS stretch_start, en AS stretch_end, readings, {_pct(_secs('st', 'en'), '3600', 1)} AS hours
FROM r WHERE rn = 1"""

RAIN_EVENTS_SQL = "WITH " + TYPED_CTE + f""",
w AS (SELECT station_id, ts, precipitation_in AS p, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev_ts
      FROM typed WHERE precipitation_in > 0),
a AS (SELECT *, sum(CASE WHEN prev_ts IS NOT NULL AND {_secs('prev_ts', 'ts')} <= 21600 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station_id ORDER BY ts) AS grp FROM w)
SELECT station_id, min(ts) AS event_start, max(ts) AS event_end, count(*) AS wet_intervals, sum(p) AS total_precip,
       max(p) AS peak_precip
FROM a GROUP BY station_id, grp"""

METRIC_EFFECTIVE_COMPLETENESS_SQL = "WITH " + _COMPLETENESS_BODY + """,
u AS (SELECT station_id, station_name, """ + ", ".join(
    f"count(*) FILTER (WHERE regexp_full_match({_trim(m)}, {_NUM_RE})) AS {m}" for m in METRIC_COLS
) + f""" FROM clean GROUP BY 1, 2),
l AS (UNPIVOT u ON stage_ft, flow_cfs, precipitation_in, h2o_temperature_c INTO NAME metric VALUE usable_readings)
SELECT c.station_id, c.station_name, l.metric, l.usable_readings, c.expected_readings,
       {_pct('l.usable_readings', 'c.expected_readings')} AS pct_usable
FROM comp c JOIN l USING (station_id, station_name)"""

SENSOR_CAPABILITIES_SQL = "WITH " + CLEAN_CTE + """,
per AS (SELECT station_id, station_type, count(*) AS rows, """ + ", ".join(
    f"count(*) FILTER (WHERE coalesce({m}, '') = '') AS {m}" for m in METRIC_COLS
) + f""" FROM clean GROUP BY 1, 2),
l AS (UNPIVOT per ON stage_ft, flow_cfs, precipitation_in, h2o_temperature_c INTO NAME metric VALUE blanks),
s AS (SELECT *, CASE WHEN blanks = rows THEN 'absent' WHEN blanks = 0 THEN 'full' ELSE 'partial' END AS status FROM l)
SELECT s.station_id, s.station_type, s.metric, {_pct('s.blanks', 's.rows')} AS pct_blank, s.status,
       s.status = 'absent' AND coalesce(e.expected, false) AS unexpected
FROM s LEFT JOIN (SELECT station_type, metric, bool_or(expected) AS expected FROM metric_expectations GROUP BY 1, 2) e
  USING (station_type, metric)"""

ALIAS_CANDIDATES_SQL = f"""
WITH st AS (
  SELECT station_id, count(DISTINCT ts) AS n, min(ts) AS first_reading, max(ts) AS last_reading FROM (
    SELECT station_id, {_ts('timestamp')} AS ts FROM readings) WHERE ts IS NOT NULL GROUP BY 1
)
SELECT a.station_id AS station_a, b.station_id AS station_b, a.n, a.first_reading, a.last_reading
FROM st a JOIN st b ON starts_with(b.station_id, a.station_id || '_') AND length(b.station_id) > length(a.station_id) + 1
 AND a.n = b.n AND a.first_reading = b.first_reading AND a.last_reading = b.last_reading"""

REDUNDANT_EXPORTS_SQL = "WITH " + ALIASED_CTE + """,
v AS (SELECT * FROM (SELECT station_id, source_file, ts, stage_ft, flow_cfs, precipitation_in, h2o_temperature_c, quality,
             row_number() OVER (PARTITION BY station_id, source_file, ts ORDER BY line_no) AS rn
             FROM aliased WHERE ts IS NOT NULL) WHERE rn = 1),
f AS (SELECT station_id, source_file, count(DISTINCT ts) AS n FROM aliased GROUP BY 1, 2),
p AS (SELECT a.station_id, a.source_file AS file_a, b.source_file AS file_b, a.n AS na, b.n AS nb
      FROM f a JOIN f b ON a.station_id = b.station_id AND a.source_file < b.source_file),
s AS (SELECT a.station_id, a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared,
             count(*) FILTER (WHERE a.stage_ft IS DISTINCT FROM b.stage_ft OR a.flow_cfs IS DISTINCT FROM b.flow_cfs
                OR a.precipitation_in IS DISTINCT FROM b.precipitation_in
                OR a.h2o_temperature_c IS DISTINCT FROM b.h2o_temperature_c OR a.quality IS DISTINCT FROM b.quality)
               AS conflicts
      FROM v a JOIN v b ON a.station_id = b.station_id AND a.ts = b.ts AND a.source_file < b.source_file
      GROUP BY 1, 2, 3)
SELECT p.station_id, p.file_a, p.file_b, coalesce(s.shared, 0) AS shared_rows, coalesce(s.conflicts, 0) AS conflicting_rows,
       p.na = coalesce(s.shared, 0) AND p.nb = coalesce(s.shared, 0) AND coalesce(s.conflicts, 0) = 0 AS is_redundant
FROM p LEFT JOIN s USING (station_id, file_a, file_b)"""

CONFLICTING_DUPLICATES_SQL = "WITH " + ALIASED_CTE + """
SELECT station_id, ts, count(*) AS n_rows,
       count(DISTINCT struct_pack(a := stage_ft, b := flow_cfs, c := precipitation_in, d := h2o_temperature_c,
                                  e := quality)) AS n_versions,
       arg_min(source_file, (source_file, line_no, loaded_at)) AS kept_source_file,
       arg_min(line_no, (source_file, line_no, loaded_at)) AS kept_line_no
FROM aliased WHERE ts IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT struct_pack(a := stage_ft, b := flow_cfs, c := precipitation_in, d := h2o_temperature_c,
                                  e := quality)) >= 2"""

LATE_ARRIVALS_SQL = "WITH " + ALIASED_CTE + f""",
l AS (SELECT station_id, epoch_us(loaded_at) - CAST(epoch(ts) AS BIGINT) * 1000000 AS us FROM aliased
      WHERE ts IS NOT NULL)
SELECT station_id, count(*) AS rows, count(*) FILTER (WHERE us > 172800000000) AS late_rows,
       {_pct('count(*) FILTER (WHERE us > 172800000000)', 'count(*)')} AS pct_late,
       sign(max(us)) * ((2 * 10 * abs(max(us)) + 3600000000) // 7200000000) / 10.0 AS max_latency_hours
FROM l GROUP BY 1"""

TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT station_id,
       CASE WHEN ({_ts('timestamp')}) IS NULL THEN 'unreadable'
            WHEN {_trim('timestamp')} <> timestamp THEN 'padded'
            WHEN contains(timestamp, 'T') THEN 't_separated' ELSE 'plain' END AS shape,
       count(*) AS n
FROM readings GROUP BY 1, 2"""

REPEATED_ROWS_AUDIT_SQL = """
WITH d AS (SELECT source_file, count(*) AS c FROM (SELECT DISTINCT * FROM readings) GROUP BY 1),
t AS (SELECT source_file, count(*) AS total_rows FROM readings GROUP BY 1),
l AS (SELECT source_file, count(*) AS distinct_lines, count(DISTINCT line_no) AS lines FROM
        (SELECT DISTINCT source_file, line_no, loaded_at FROM readings) GROUP BY 1),
r AS (SELECT source_file, count(*) AS relanded FROM
        (SELECT source_file, line_no FROM (SELECT DISTINCT source_file, line_no, loaded_at FROM readings)
         GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT t.source_file, t.total_rows, d.c AS distinct_rows, t.total_rows - d.c AS repeated_rows,
       l.distinct_lines, coalesce(r.relanded, 0) AS relanded_lines
FROM t JOIN d USING (source_file) JOIN l USING (source_file) LEFT JOIN r USING (source_file)"""

_GAP_CTES = INTERVALS_CTE[len(CLEAN_CTE):]
_EXCLUDED_CTES = _EXCLUDED_BODY[len(INTERVALS_CTE):]

DAILY_ROLLUP_SQL = "WITH " + _INTERP_BODY + _GAP_CTES + _EXCLUDED_CTES + """
SELECT station_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE NOT is_interpolated) AS observed_readings,
       count(*) FILTER (WHERE is_interpolated) AS filled_readings,
       avg(stage_ft) AS stage_mean, min(stage_ft) AS stage_min, max(stage_ft) AS stage_max,
       avg(flow_cfs) AS flow_mean, avg(h2o_temperature_c) AS temp_mean,
       sum(precipitation_in) FILTER (WHERE NOT is_interpolated) AS precip_observed,
       sum(precipitation_in) FILTER (WHERE is_interpolated) AS precip_filled
FROM interp
WHERE (station_id, CAST(ts AS DATE)) NOT IN (SELECT (station_id, day) FROM excluded)
GROUP BY 1, 2"""

APPLY_GAP_POLICY_SQL = DAILY_ROLLUP_SQL

GAP_FILL_AUDIT_SQL = "WITH " + _INTERP_BODY + """,
m AS (
  SELECT station_id, CAST(date_trunc('month', ts) AS DATE) AS month,
         count(*) FILTER (WHERE NOT is_interpolated) AS observed_readings,
         count(*) FILTER (WHERE is_interpolated) AS filled_readings
  FROM interp GROUP BY 1, 2
)
SELECT *, round(100.0 * filled_readings / (observed_readings + filled_readings), 1) AS pct_filled FROM m"""

REGULAR_SERIES_SQL = "WITH " + _INTERP_BODY + f""",
cuts AS (SELECT *, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS before FROM interp),
parts AS (
  SELECT *, 1 + sum(CASE WHEN {_secs('before', 'ts')} > 86400 THEN 1 ELSE 0 END)
             OVER (PARTITION BY station_id ORDER BY ts) AS segment,
         time_bucket(INTERVAL 900 SECOND, ts + INTERVAL 450 SECOND) AS slot
  FROM (SELECT * EXCLUDE (before), coalesce(before, ts) AS before FROM cuts)
),
best AS (
  SELECT * FROM parts
  QUALIFY row_number() OVER (PARTITION BY station_id, segment, slot
                             ORDER BY is_interpolated, abs({_secs('slot', 'ts')}), ts) = 1
),
grid AS (
  SELECT station_id, segment, unnest(generate_series(min(slot), max(slot), INTERVAL 900 SECOND)) AS slot
  FROM best GROUP BY 1, 2
)
SELECT g.station_id, CAST(g.segment AS BIGINT) AS segment, g.slot,
       CASE WHEN b.ts IS NULL THEN 'missing' WHEN b.is_interpolated THEN 'filled' ELSE 'observed' END AS status,
       """ + ", ".join(f"b.{m}" for m in METRIC_COLS) + """
FROM grid g LEFT JOIN best b USING (station_id, segment, slot)"""

STORM_STAGE_RESPONSE_SQL = "WITH events AS (" + RAIN_EVENTS_SQL + "), " + TYPED_CTE + f""",
spans AS (SELECT *, lead(event_start) OVER (PARTITION BY station_id ORDER BY event_start) AS next_start FROM events),
stages AS (SELECT station_id, ts, stage_ft FROM typed WHERE stage_ft IS NOT NULL),
base AS (
  SELECT e.station_id, e.event_start, arg_max(s.stage_ft, s.ts) AS base_stage
  FROM spans e JOIN stages s ON s.station_id = e.station_id
    AND s.ts BETWEEN e.event_start - INTERVAL 21600 SECOND AND e.event_start
  GROUP BY 1, 2
),
peak AS (
  SELECT e.station_id, e.event_start, e.event_end, e.total_precip, s.stage_ft AS peak_stage, s.ts AS peak_ts
  FROM spans e JOIN stages s ON s.station_id = e.station_id AND s.ts > e.event_start
    AND s.ts <= e.event_end + INTERVAL 86400 SECOND AND (e.next_start IS NULL OR s.ts < e.next_start)
  QUALIFY row_number() OVER (PARTITION BY e.station_id, e.event_start ORDER BY s.stage_ft DESC, s.ts) = 1
)
SELECT p.station_id, p.event_start, p.event_end, p.total_precip, b.base_stage, p.peak_stage, p.peak_ts,
       p.peak_stage - b.base_stage AS rise_ft, {_secs('p.event_start', 'p.peak_ts')} AS seconds_to_peak
FROM peak p JOIN base b USING (station_id, event_start)"""

# For every instant at which a row of a station and time landed, the row kept among those landed by then.
CLEAN_READINGS_HISTORY_SQL = "WITH " + ALIASED_CTE + """,
landed AS (SELECT DISTINCT *, CASE WHEN ts IS NULL THEN timestamp END AS text FROM aliased),
instants AS (SELECT DISTINCT station_id, ts, text, loaded_at AS instant FROM landed),
kept AS (
  SELECT i.instant, l.* FROM instants i JOIN landed l ON l.station_id = i.station_id
    AND l.ts IS NOT DISTINCT FROM i.ts AND l.text IS NOT DISTINCT FROM i.text AND l.loaded_at <= i.instant
  QUALIFY row_number() OVER (PARTITION BY i.station_id, i.ts, i.text, i.instant
                             ORDER BY l.source_file, l.line_no, l.loaded_at) = 1
),
versions AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY station_id, ts, text, source_file, line_no, loaded_at
                                                ORDER BY instant) = 1
)
SELECT station_id, station_name, station_type, has_rain_gauge, timestamp, ts, source_file, line_no, loaded_at,
       stage_ft, flow_cfs, precipitation_in, h2o_temperature_c, quality, instant AS valid_from,
       lead(instant) OVER (PARTITION BY station_id, ts, text ORDER BY instant) AS valid_to
FROM versions"""

RENAMED_STATIONS_SQL = f"""
WITH cells AS (
""" + " UNION ALL ".join(f"SELECT station_id, {_ts('timestamp')} AS ts, '{m}' AS metric, {_num(m)} AS value FROM readings" for m in METRIC_COLS) + """
),
points AS (SELECT DISTINCT * FROM cells WHERE ts IS NOT NULL AND value <> 0),
sizes AS (SELECT station_id, count(*) AS n FROM points GROUP BY 1),
shared AS (
  SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS n
  FROM points a JOIN points b ON a.ts = b.ts AND a.metric = b.metric AND a.value = b.value AND a.station_id < b.station_id
  GROUP BY 1, 2
)
SELECT station_a, station_b, x.n AS points_a, y.n AS points_b, s.n AS shared_points
FROM shared s JOIN sizes x ON x.station_id = station_a JOIN sizes y ON y.station_id = station_b
WHERE s.n >= 96 AND 10 * s.n >= 9 * least(x.n, y.n)"""

COMPARE_COMPLETENESS_SQL = "WITH " + CLEAN_CTE + f""",
timed AS (SELECT station_id, ts FROM clean WHERE ts IS NOT NULL),
bounds AS (SELECT station_id, min(ts) AS a, max(ts) AS b FROM timed GROUP BY 1),
spans AS (
  SELECT x.station_id AS station_a, y.station_id AS station_b, greatest(x.a, y.a) AS span_start, least(x.b, y.b) AS span_end
  FROM bounds x JOIN bounds y ON x.station_id < y.station_id WHERE greatest(x.a, y.a) < least(x.b, y.b)
),
counted AS (
  SELECT s.*, {_secs('span_start', 'span_end')} // 900 AS expected_readings,
         count(*) FILTER (t.station_id = station_a) AS readings_a, count(*) FILTER (t.station_id = station_b) AS readings_b
  FROM spans s JOIN timed t ON t.station_id IN (station_a, station_b) AND t.ts BETWEEN span_start AND span_end GROUP BY ALL
)
SELECT station_a, station_b, span_start, span_end, expected_readings, readings_a, readings_b,
       {_pct('readings_a', 'expected_readings')} AS pct_a, {_pct('readings_b', 'expected_readings')} AS pct_b FROM counted"""

CHECK_GAP_FILLING_SQL = "WITH " + TYPED_CTE + """,
numbered AS (
  SELECT *, epoch(ts) AS sec, row_number() OVER w AS i,
         coalesce(epoch(ts) - epoch(lag(ts) OVER w) > 1200, true) AS gap
  FROM typed WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
grouped AS (SELECT *, sum(gap::INT) OVER (PARTITION BY station_id ORDER BY i) AS piece FROM numbered),
long AS (
""" + " UNION ALL ".join(f"SELECT station_id, piece, i, sec, '{m}' AS metric, {m} AS v FROM grouped" for m in METRIC_COLS) + """
),
errors AS (
  SELECT a.station_id, a.metric, b.i - a.i - 1 AS missing_readings,
         abs(a.v + (b.v - a.v) * (m.sec - a.sec) / (b.sec - a.sec) - m.v) AS e
  FROM long a JOIN long b ON a.station_id = b.station_id AND a.piece = b.piece AND a.metric = b.metric AND b.i BETWEEN a.i + 2 AND a.i + 8
  JOIN long m ON m.station_id = a.station_id AND m.piece = a.piece AND m.metric = a.metric AND m.i > a.i AND m.i < b.i
  WHERE b.sec - a.sec > 1200 AND b.sec - a.sec <= 7200 AND a.v + b.v + m.v IS NOT NULL
)
SELECT station_id, metric, missing_readings, count(*) AS estimates,
       avg(CASE WHEN e < 0.000001 THEN 0 ELSE e END) AS mean_error, max(CASE WHEN e < 0.000001 THEN 0 ELSE e END) AS max_error
FROM errors GROUP BY ALL"""

COMPLETENESS_BY_CADENCE_SQL = "WITH " + INTERVALS_CTE + f""",
timed AS (SELECT station_id, ts, ts::DATE AS day, (elapsed_seconds + 30) // 60 AS m FROM intervals2),
daily AS (SELECT station_id, day, m, count(*) AS n FROM timed WHERE m > 0 GROUP BY ALL),
cadences AS (
  SELECT station_id, day, m FROM daily QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY n DESC, m) = 1
),
usual AS (
  SELECT station_id, m AS usual FROM (SELECT station_id, m, sum(n) AS n FROM daily GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n DESC, m) = 1
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day) - row_number() OVER (PARTITION BY station_id, m ORDER BY day) AS run
  FROM cadences
),
kept AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY station_id, m, run) >= 7),
starts AS (SELECT * FROM kept QUALIFY m IS DISTINCT FROM lag(m) OVER (PARTITION BY station_id ORDER BY day)),
placed AS (
  SELECT t.station_id, t.ts,
         coalesce((SELECT max(day) FROM starts s WHERE s.station_id = t.station_id AND s.day <= t.day),
                  (SELECT min(day) FROM starts s WHERE s.station_id = t.station_id)) AS start
  FROM timed t
),
scored AS (
  SELECT p.station_id, min(ts) AS first_reading, max(ts) AS last_reading, coalesce(s.m, u.usual) AS cadence_minutes, count(*) AS readings
  FROM placed p JOIN usual u USING (station_id) LEFT JOIN starts s ON s.station_id = p.station_id AND s.day = p.start
  GROUP BY p.station_id, p.start, s.m, u.usual
),
final AS (SELECT *, {_secs('first_reading', 'last_reading')} // (60 * cadence_minutes) AS expected_readings FROM scored)
SELECT *, {_pct('readings', 'expected_readings')} AS pct_complete FROM final"""
