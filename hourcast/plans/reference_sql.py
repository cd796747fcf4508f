"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same table as the job of the same name, directly
over the input tables registered as views under their names.  The tests run
them in DuckDB and compare the results with the Spark jobs row for row.  The
hourly pipeline is written once as a chain of common table expressions,
partitioned by the series keys when there are any.
"""

from __future__ import annotations

HOUR_LAGS = range(1, 8)
DAY_LAGS = range(1, 8)


def _by(keys):
    return ", ".join(keys) + ", " if keys else ""


def _part(keys):
    return "PARTITION BY " + ", ".join(keys) + " " if keys else ""


def _on(keys, a, b):
    return "".join(f" AND {a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


def series_ctes(source: str, keys=(), time_col: str = "pickup_datetime", where: str = "TRUE") -> str:
    """CTEs counts, grid, filled, nb (neighbours) and repaired over ``source``."""
    k = _by(keys)
    kd = "".join(f"d.{x}, " for x in keys)
    return f"""
counts AS (
  SELECT {k}CAST({time_col} AS DATE) AS pickup_date, CAST(hour({time_col}) AS INTEGER) AS pickup_hour,
         CAST(COUNT(*) AS BIGINT) AS pickups
  FROM {source} WHERE {time_col} IS NOT NULL AND ({where})
  GROUP BY ALL),
dates AS (SELECT DISTINCT {k}pickup_date FROM counts),
hours AS (SELECT DISTINCT {k}pickup_hour FROM counts),
grid AS (
  SELECT {kd}CAST(d.pickup_date + h.pickup_hour * INTERVAL 1 HOUR AS TIMESTAMP) AS pickup_datetime,
         d.pickup_date, h.pickup_hour
  FROM dates d JOIN hours h ON TRUE{_on(keys, 'd', 'h')}),
filled AS (
  SELECT {''.join(f'g.{x}, ' for x in keys)}g.pickup_datetime, g.pickup_date, g.pickup_hour,
         CAST(COALESCE(c.pickups, 0) AS BIGINT) AS pickups
  FROM grid g LEFT JOIN counts c
    ON g.pickup_date = c.pickup_date AND g.pickup_hour = c.pickup_hour{_on(keys, 'g', 'c')}),
nb AS (
  SELECT *, LAG(pickups) OVER w AS pickups_hour_lag_1, LEAD(pickups) OVER w AS pickups_hour_lead_1
  FROM filled WINDOW w AS ({_part(keys)}ORDER BY pickup_datetime)),
repaired AS (
  SELECT {k}pickup_datetime, pickup_date,
         pickup_datetime + INTERVAL 5 HOUR AS target_pickup_datetime,
         CAST(hour(pickup_datetime + INTERVAL 5 HOUR) AS INTEGER) AS target_pickup_hour,
         CAST(dayofweek(pickup_datetime + INTERVAL 5 HOUR) + 1 AS INTEGER) AS target_pickup_dw,
         CAST(CASE WHEN pickups = 0 AND pickups_hour_lag_1 > 0 AND pickups_hour_lead_1 > 0
                   THEN (pickups_hour_lag_1 + pickups_hour_lead_1) // 2 ELSE pickups END AS BIGINT) AS pickups
  FROM nb)"""


def feature_ctes(keys=()) -> str:
    """CTEs daily, daylags, lagged, features and train, following :func:`series_ctes`."""
    k = _by(keys)
    hl = ",\n         ".join(f"LAG(pickups, {i}) OVER w AS pickups_hour_lag_{i}" for i in HOUR_LAGS)
    dl = ",\n         ".join(f"LAG(pickups, {i}) OVER w AS pickups_date_lag_{i}" for i in DAY_LAGS)
    dcols = ", ".join(f"d.pickups_date_lag_{i}" for i in DAY_LAGS)
    return f""",
daily AS (SELECT {k}pickup_date, CAST(SUM(pickups) AS BIGINT) AS pickups FROM repaired GROUP BY ALL),
daylags AS (
  SELECT {k}pickup_date,
         {dl}
  FROM daily WINDOW w AS ({_part(keys)}ORDER BY pickup_date)),
lagged AS (
  SELECT {k}pickup_datetime, pickup_date, target_pickup_datetime, target_pickup_hour, target_pickup_dw,
         pickups AS pickups_hour_lag_0,
         {hl}
  FROM repaired WINDOW w AS ({_part(keys)}ORDER BY pickup_datetime)),
features AS (
  SELECT l.*, {dcols}
  FROM lagged l JOIN daylags d ON l.pickup_date = d.pickup_date{_on(keys, 'l', 'd')}),
train AS (
  SELECT {''.join(f'f.{x}, ' for x in keys)}
         CAST(ROW_NUMBER() OVER ({_part(['f.' + x for x in keys])}ORDER BY f.pickup_datetime) AS BIGINT) AS id,
         f.* EXCLUDE ({', '.join(keys) if keys else 'pickup_hour_dummy'}),
         p.pickups AS target_pickups
  FROM features f LEFT JOIN repaired p
    ON f.target_pickup_datetime = p.pickup_datetime{_on(keys, 'f', 'p')}
  WHERE f.pickups_date_lag_7 IS NOT NULL)"""


def _with(*parts) -> str:
    return "WITH " + "".join(parts)


_TRIPS = "taxi_trips"

_SERIES = series_ctes(_TRIPS)
_TRAIN = series_ctes(_TRIPS) + feature_ctes().replace(" EXCLUDE (pickup_hour_dummy)", "")

HOURLY_PICKUP_COUNTS = f"""{_with(_SERIES)}
SELECT pickup_date + pickup_hour * INTERVAL 1 HOUR AS pickup_datetime, pickup_date, pickups FROM counts"""

ZONE_HOURLY_PICKUP_COUNTS = """
SELECT pickup_zone_id, date_trunc('hour', pickup_datetime) AS pickup_datetime, CAST(COUNT(*) AS BIGINT) AS pickups
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

BOROUGH_HOURLY_PICKUP_COUNTS = """
SELECT z.borough, date_trunc('hour', t.pickup_datetime) AS pickup_datetime, CAST(COUNT(*) AS BIGINT) AS pickups
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pickup_zone_id = z.zone_id
WHERE t.pickup_datetime IS NOT NULL GROUP BY ALL"""

OBSERVED_PICKUP_DATES = """
SELECT DISTINCT CAST(pickup_datetime AS DATE) AS pickup_date FROM taxi_trips WHERE pickup_datetime IS NOT NULL"""

OBSERVED_PICKUP_HOURS = """
SELECT DISTINCT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour FROM taxi_trips
WHERE pickup_datetime IS NOT NULL"""

INCOMPLETE_DAYS_BEFORE_FILL = f"""{_with(_SERIES)}
SELECT pickup_date, CAST(COUNT(*) AS BIGINT) AS hour_count FROM counts GROUP BY 1 HAVING COUNT(*) <> 24
ORDER BY 1"""

INCOMPLETE_DAYS_AFTER_FILL = f"""{_with(_SERIES)}
SELECT pickup_date, CAST(COUNT(*) AS BIGINT) AS hour_count FROM filled GROUP BY 1 HAVING COUNT(*) <> 24
ORDER BY 1"""

HOUR_GRID = f"""{_with(_SERIES)}
SELECT pickup_datetime, pickup_date, pickup_hour FROM grid"""

ZERO_FILLED_PICKUPS = f"""{_with(_SERIES)}
SELECT pickup_datetime, pickup_date, pickups, pickups_hour_lag_1, pickups_hour_lead_1 FROM nb"""

ZERO_PICKUP_HOURS = f"""{_with(_SERIES)}
SELECT pickup_datetime, pickup_date, pickups, pickups_hour_lag_1, pickups_hour_lead_1 FROM nb WHERE pickups = 0"""

IMPUTED_HOURS = f"""{_with(_SERIES)}
SELECT pickup_datetime, pickups_hour_lag_1 AS previous_pickups, pickups_hour_lead_1 AS next_pickups,
       CAST((pickups_hour_lag_1 + pickups_hour_lead_1) // 2 AS BIGINT) AS pickups
FROM nb WHERE pickups = 0 AND pickups_hour_lag_1 > 0 AND pickups_hour_lead_1 > 0"""

BUILD_HOURLY_PICKUPS = f"""{_with(_SERIES)}
SELECT * FROM repaired"""

LOOKUP_PICKUP_HOUR = f"""{_with(_SERIES)}
SELECT * FROM repaired WHERE pickup_datetime = TIMESTAMP '2013-03-10 02:00:00'"""

DAILY_PICKUP_TOTALS = f"""{_with(_TRAIN)}
SELECT pickup_date, pickups FROM daily"""

DAILY_TOTAL_LAGS = f"""{_with(_TRAIN)}
SELECT * FROM daylags"""

HOUR_LAG_FEATURES = f"""{_with(_TRAIN)}
SELECT pickup_datetime, {', '.join(f'pickups_hour_lag_{i}' for i in range(8))} FROM lagged"""

BUILD_LAG_FEATURES = f"""{_with(_TRAIN)}
SELECT * FROM features"""

LABELLED_SERIES = f"""{_with(_SERIES)}
SELECT h.*, p.pickups AS target_pickups
FROM repaired h LEFT JOIN repaired p ON h.target_pickup_datetime = p.pickup_datetime"""

BUILD_TRAINING_TABLE = f"""{_with(_TRAIN)}
SELECT * FROM train"""

PREVIEW_TRAINING_ROWS = f"""{_with(_TRAIN)}
SELECT * FROM train WHERE id <= 100 ORDER BY id"""

SPLIT_TRAIN_TEST = f"""{_with(_TRAIN)}
SELECT CASE WHEN target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00' THEN 'train' ELSE 'test' END AS split, *
FROM train
WHERE target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00'
   OR pickup_datetime >= TIMESTAMP '2013-04-13 00:00:00'"""

FACTOR_LABELS = f"""{_with(_TRAIN)}
SELECT id,
       CASE WHEN target_pickup_hour BETWEEN 0 AND 23 THEN CAST(target_pickup_hour AS VARCHAR) END AS hour_label,
       CASE WHEN target_pickup_hour BETWEEN 0 AND 23 THEN target_pickup_hour END AS hour_index,
       CASE target_pickup_dw WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
            WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END
         AS dw_label,
       CASE WHEN target_pickup_dw BETWEEN 1 AND 7 THEN target_pickup_dw - 1 END AS dw_index
FROM train"""

_ZONE_SERIES = series_ctes(_TRIPS, ["pickup_zone_id"], where="pickup_zone_id IS NOT NULL")

BUILD_ZONE_HOURLY_PICKUPS = f"""{_with(_ZONE_SERIES)}
SELECT * FROM repaired"""

BUILD_ZONE_TRAINING_TABLES = f"""{_with(_ZONE_SERIES, feature_ctes(["pickup_zone_id"]))}
SELECT * FROM train"""

_EVENT_SERIES = series_ctes("events", time_col="ts")

BUILD_EVENT_HOURLY_SERIES = f"""{_with(_EVENT_SERIES)}
SELECT * FROM repaired"""

BUILD_EVENT_TRAINING_TABLE = f"""{_with(_EVENT_SERIES, feature_ctes().replace(" EXCLUDE (pickup_hour_dummy)", ""))}
SELECT * FROM train"""

BUILD_EVENT_TYPE_TRAINING_TABLES = f"""{_with(series_ctes("events", ["event_type"], time_col="ts",
                                               where="event_type IS NOT NULL"), feature_ctes(["event_type"]))}
SELECT * FROM train"""

TRIP_FEED_AUDIT = """
WITH zones AS (SELECT DISTINCT zone_id FROM taxi_zones),
t AS (SELECT t.*, z.zone_id AS listed FROM taxi_trips t LEFT JOIN zones z ON t.pickup_zone_id = z.zone_id),
d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM taxi_trips)),
r AS (SELECT COUNT(*) AS n FROM (SELECT trip_id FROM taxi_trips GROUP BY 1 HAVING COUNT(*) > 1))
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_pickup_rows,
       CAST(COUNT(*) FILTER (WHERE pickup_datetime = TIMESTAMP '2000-01-01 00:00:00') AS BIGINT) AS meter_reset_rows,
       CAST(COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS dropoff_before_pickup_rows,
       CAST(COUNT(*) FILTER (WHERE pickup_zone_id IS NULL) AS BIGINT) AS null_zone_rows,
       CAST(COUNT(*) FILTER (WHERE pickup_zone_id IS NOT NULL AND listed IS NULL) AS BIGINT) AS unlisted_zone_rows,
       CAST(COUNT(*) - (SELECT n FROM d) AS BIGINT) AS repeated_rows,
       CAST((SELECT n FROM r) AS BIGINT) AS repeated_trip_ids,
       CAST(COUNT(*) FILTER (WHERE received_at > dropoff_datetime + INTERVAL 1 HOUR) AS BIGINT) AS late_rows
FROM t"""

REPEATED_TRIP_RECORDS = """
WITH d AS (SELECT trip_id, COUNT(*) AS c FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY 1)
SELECT t.trip_id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(ANY_VALUE(d.c) AS BIGINT) AS n_distinct_rows,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM taxi_trips t JOIN d USING (trip_id)
GROUP BY t.trip_id HAVING COUNT(*) >= 2"""

_DEDUP = "(SELECT DISTINCT * FROM pickup_forecasts)"

DEDUPLICATE_FORECASTS = f"SELECT * FROM {_DEDUP}"

FORECAST_ERRORS = f"""
WITH f AS {_DEDUP},
e AS (SELECT *, CASE WHEN forecasted_pickups IS NOT NULL AND target_pickups IS NOT NULL
                     THEN forecasted_pickups - target_pickups END AS err,
             CASE WHEN forecasted_pickups IS NOT NULL AND target_pickups IS NOT NULL
                  THEN CAST(target_pickups AS DOUBLE) END AS y FROM f)
SELECT run_id, model_key, model_version, CAST(COUNT(*) AS BIGINT) AS n_scored,
       CAST(COUNT(err) AS BIGINT) AS n_evaluated,
       SQRT(AVG(err * err)) AS rmse, AVG(ABS(err)) AS mae,
       CASE WHEN VAR_POP(y) * COUNT(err) > 0 THEN 1 - SUM(err * err) / (VAR_POP(y) * COUNT(err)) END AS r2
FROM e GROUP BY ALL"""

FORECAST_ERRORS_BY_TARGET_HOUR = f"""
WITH f AS {_DEDUP}
SELECT model_key, model_version, CAST(hour(target_pickup_datetime) AS INTEGER) AS target_hour,
       CAST(COUNT(*) AS BIGINT) AS n_evaluated,
       AVG(ABS(forecasted_pickups - target_pickups)) AS mae,
       SQRT(AVG((forecasted_pickups - target_pickups) ^ 2)) AS rmse
FROM f WHERE forecasted_pickups IS NOT NULL AND target_pickups IS NOT NULL GROUP BY ALL"""

BACKTEST_AGAINST_ACTUALS = f"""
WITH f AS (SELECT * FROM {_DEDUP} WHERE forecasted_pickups IS NOT NULL),
a AS (
  SELECT f.model_key, f.model_version, f.forecasted_pickups,
         (SELECT COUNT(*) FROM taxi_trips t
           WHERE t.pickup_datetime IS NOT NULL
             AND date_trunc('hour', t.pickup_datetime) = f.target_pickup_datetime
             AND (f.pickup_zone_id IS NULL OR t.pickup_zone_id = f.pickup_zone_id)) AS actual
  FROM f)
SELECT model_key, model_version, CAST(COUNT(*) AS BIGINT) AS n_forecasts,
       AVG(ABS(forecasted_pickups - actual)) AS mae,
       SQRT(AVG((forecasted_pickups - actual) ^ 2)) AS rmse,
       AVG(forecasted_pickups - actual) AS bias
FROM a GROUP BY ALL"""

LATEST_MODEL_VERSIONS = """
SELECT registry_id, model_key, version, algorithm, trained_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_key ORDER BY version DESC, trained_at DESC, registry_id DESC) AS rn
  FROM model_registry) WHERE rn = 1"""

LOAD_MODEL_BY_KEY = """
SELECT registry_id, model_key, version, algorithm, trained_at, artifact FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_key ORDER BY version DESC, trained_at DESC, registry_id DESC) AS rn
  FROM model_registry WHERE model_key = 'pickups_gbt') WHERE rn = 1"""

REGISTRY_CONFLICTS = """
SELECT model_key, version, CAST(COUNT(*) AS BIGINT) AS n_rows, list_sort(list(registry_id)) AS registry_ids
FROM model_registry GROUP BY ALL HAVING COUNT(*) >= 2"""

PUT_OBJECTS = """
WITH p AS (SELECT * FROM object_requests WHERE action = 'put'),
firsts AS (SELECT key, MIN(request_id) AS first_id FROM p WHERE key IS NOT NULL GROUP BY 1)
SELECT p.request_id, p.key,
       CASE WHEN p.key IS NULL THEN 'null_key'
            WHEN NOT EXISTS (SELECT 1 FROM object_store s WHERE s.key = p.key)
                 AND p.request_id = (SELECT first_id FROM firsts f WHERE f.key = p.key) THEN 'inserted'
            ELSE 'exists' END AS outcome,
       CAST(octet_length(p.value) AS BIGINT) AS bytes
FROM p"""

GET_OBJECTS = """
SELECT g.request_id, g.key, s.key IS NOT NULL AS found, s.value
FROM (SELECT * FROM object_requests WHERE action = 'get') g LEFT JOIN object_store s ON g.key = s.key"""

DELETE_OBJECTS = """
SELECT key, value FROM object_store s
WHERE NOT EXISTS (SELECT 1 FROM object_requests r WHERE r.action = 'delete' AND r.key = s.key)"""

APPLY_OBJECT_REQUESTS = """
WITH RECURSIVE
q AS (SELECT ROW_NUMBER() OVER (ORDER BY request_id) AS step, * FROM object_requests),
keys AS (SELECT key FROM object_store UNION SELECT key FROM object_requests WHERE key IS NOT NULL),
state(step, key, present, value) AS (
  SELECT 0, k.key, s.key IS NOT NULL, s.value FROM keys k LEFT JOIN object_store s ON k.key = s.key
  UNION ALL
  SELECT st.step + 1, st.key,
         CASE WHEN q.key IS DISTINCT FROM st.key THEN st.present
              WHEN q.action = 'delete' THEN FALSE
              WHEN q.action = 'put' THEN TRUE
              ELSE st.present END,
         CASE WHEN q.key IS DISTINCT FROM st.key THEN st.value
              WHEN q.action = 'delete' THEN NULL
              WHEN q.action = 'put' AND NOT st.present THEN q.value
              ELSE st.value END
  FROM state st JOIN q ON q.step = st.step + 1)
SELECT key, value FROM state WHERE step = (SELECT COUNT(*) FROM q) AND present"""


NUMERIC_SUMMARY = f"""{_with(_TRAIN)}
, tr AS (SELECT * FROM train WHERE target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00')
SELECT 'target_pickups' AS column_name, AVG(target_pickups) AS mean, STDDEV_SAMP(target_pickups) AS std_dev,
       CAST(MIN(target_pickups) AS DOUBLE) AS min_value, CAST(MAX(target_pickups) AS DOUBLE) AS max_value,
       CAST(COUNT(target_pickups) AS BIGINT) AS valid_obs,
       CAST(COUNT(*) FILTER (WHERE target_pickups IS NULL) AS BIGINT) AS missing_obs
FROM tr"""

FACTOR_LEVEL_COUNTS = f"""{_with(_TRAIN)}
, tr AS (SELECT * FROM train WHERE target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00'),
lv AS (
  SELECT 'target_pickup_hour' AS factor, CAST(h AS VARCHAR) AS level, CAST(h AS INTEGER) AS level_index,
         CAST(h AS INTEGER) AS value FROM range(24) t(h)
  UNION ALL
  SELECT 'target_pickup_dw', ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][d],
         CAST(d - 1 AS INTEGER), CAST(d AS INTEGER) FROM range(1, 8) t(d))
SELECT lv.factor, lv.level, lv.level_index,
       CAST((SELECT COUNT(*) FROM tr WHERE (CASE lv.factor WHEN 'target_pickup_hour' THEN tr.target_pickup_hour
                                                    ELSE tr.target_pickup_dw END) = lv.value) AS BIGINT) AS row_count
FROM lv"""

_HIST = f"""{_with(_TRAIN)}
, tr AS (SELECT * FROM train WHERE target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00'),
st AS (SELECT CAST(MIN(target_pickups) AS DOUBLE) AS lo, (MAX(target_pickups) - MIN(target_pickups)) / 10.0 AS w
       FROM tr),
b AS (SELECT tr.*, CASE WHEN st.w = 0 THEN 1
                        ELSE 1 + (SELECT COUNT(*) FROM range(1, 10) e(i)
                                  WHERE tr.target_pickups >= st.lo + e.i * st.w) END AS bin
      FROM tr, st WHERE tr.target_pickups IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, st.lo + (i - 1) * st.w AS lower, st.lo + i * st.w AS upper
         FROM range(1, 11) r(i), st WHERE st.lo IS NOT NULL)"""

LABEL_HISTOGRAM = f"""{_HIST}
SELECT bins.bin, bins.lower, bins.upper, CAST((SELECT COUNT(*) FROM b WHERE b.bin = bins.bin) AS BIGINT) AS row_count
FROM bins"""

LABEL_HISTOGRAM_BY_WEEKDAY = f"""{_HIST}
SELECT CAST(d AS INTEGER) AS target_pickup_dw,
       ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][d] AS dw_label,
       bins.bin, bins.lower, bins.upper,
       CAST((SELECT COUNT(*) FROM b WHERE b.bin = bins.bin AND b.target_pickup_dw = d) AS BIGINT) AS row_count
FROM bins, range(1, 8) t(d)"""

INGEST_TRIP_FEED = """
SELECT trip_id, pickup_datetime, received_at, pickup_datetime IS NOT NULL AS accepted,
       CASE WHEN pickup_datetime IS NULL THEN 'null_pickup' END AS reason
FROM taxi_trips"""

STREAM_ON_TIME_HOURLY_PICKUPS = """
SELECT date_trunc('hour', pickup_datetime) AS pickup_datetime,
       CAST(COUNT(*) FILTER (WHERE received_at < date_trunc('hour', pickup_datetime) + INTERVAL 4 HOUR) AS BIGINT)
         AS on_time_pickups,
       CAST(COUNT(*) FILTER (WHERE received_at >= date_trunc('hour', pickup_datetime) + INTERVAL 4 HOUR) AS BIGINT)
         AS late_pickups
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1"""

WEEKLY_PICKUP_PROFILE = f"""{_with(_SERIES)}
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_dw, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS n_hours, AVG(pickups) AS mean_pickups, MAX(pickups) AS max_pickups
FROM repaired WHERE CAST(pickup_datetime AS DATE) <> DATE '2000-01-01' GROUP BY ALL"""

FORECAST_ERRORS_BY_ZONE = f"""
WITH f AS {_DEDUP},
e AS (SELECT *, CASE WHEN forecasted_pickups IS NOT NULL AND target_pickups IS NOT NULL
                     THEN forecasted_pickups - target_pickups END AS err,
             CASE WHEN forecasted_pickups IS NOT NULL AND target_pickups IS NOT NULL
                  THEN CAST(target_pickups AS DOUBLE) END AS y FROM f)
SELECT model_key, model_version, pickup_zone_id, CAST(COUNT(err) AS BIGINT) AS n_evaluated,
       SQRT(AVG(err * err)) AS rmse, AVG(ABS(err)) AS mae,
       CASE WHEN VAR_POP(y) * COUNT(err) > 0 THEN 1 - SUM(err * err) / (VAR_POP(y) * COUNT(err)) END AS r2
FROM e GROUP BY ALL"""

FORECAST_RUN_HISTORY = f"""
WITH r AS ({FORECAST_ERRORS})
SELECT model_key, model_version, run_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY model_key, model_version ORDER BY run_id) AS INTEGER) AS run_seq,
       n_scored, n_evaluated, rmse, mae,
       rmse - LAG(rmse) OVER (PARTITION BY model_key, model_version ORDER BY run_id) AS rmse_change,
       rmse - FIRST_VALUE(rmse) OVER (PARTITION BY model_key, model_version ORDER BY run_id) AS rmse_vs_first
FROM r"""

_TABLE_TYPES = (
    [("id", "bigint")]
    + [("pickup_datetime", "timestamp_ntz"), ("pickup_date", "date"), ("target_pickup_datetime", "timestamp_ntz"),
       ("target_pickup_hour", "factor"), ("target_pickup_dw", "factor")]
    + [(f"pickups_hour_lag_{i}", "bigint") for i in range(8)]
    + [(f"pickups_date_lag_{i}", "bigint") for i in DAY_LAGS]
    + [("target_pickups", "bigint")]
)
_LEVELS = {
    "target_pickup_hour": "[" + ", ".join(f"'{h}'" for h in range(24)) + "]",
    "target_pickup_dw": "['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']",
}


def _variable_rows() -> str:
    parts = []
    for split in ("train", "test"):
        for pos, (name, kind) in enumerate(_TABLE_TYPES, start=1):
            ranged = kind == "bigint"
            low = f"CAST(MIN({name}) AS DOUBLE)" if ranged else "CAST(NULL AS DOUBLE)"
            high = f"CAST(MAX({name}) AS DOUBLE)" if ranged else "CAST(NULL AS DOUBLE)"
            levels = _LEVELS.get(name, "CAST(NULL AS VARCHAR[])")
            parts.append(
                f"SELECT '{split}' AS split, '{name}' AS column_name, {pos} AS position, '{kind}' AS data_type, "
                f"{levels} AS levels, {low} AS low, {high} AS high"
                + (f" FROM s WHERE split = '{split}'" if ranged else "")
            )
    return "\nUNION ALL ".join(parts)


VARIABLE_INFO = f"""{_with(_TRAIN)}
, s AS (
  SELECT CASE WHEN target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00' THEN 'train' ELSE 'test' END AS split, *
  FROM train
  WHERE target_pickup_datetime < TIMESTAMP '2013-04-13 00:00:00'
     OR pickup_datetime >= TIMESTAMP '2013-04-13 00:00:00')
{_variable_rows()}"""

FORECAST_INTERVALS = """
WITH forecasts AS (SELECT DISTINCT * FROM pickup_forecasts),
errors AS (
  SELECT model_key, model_version, pickup_zone_id, target_pickup_datetime, abs(forecasted_pickups - target_pickups) AS error
  FROM forecasts WHERE forecasted_pickups IS NOT NULL AND target_pickups IS NOT NULL),
known AS (
  SELECT f.model_key, f.model_version, f.pickup_zone_id, f.pickup_datetime, count(e.error) AS n_errors,
         list(e.error ORDER BY e.error) FILTER (e.error IS NOT NULL) AS by_size
  FROM (SELECT DISTINCT model_key, model_version, pickup_zone_id, pickup_datetime FROM forecasts) f
  LEFT JOIN errors e ON e.model_key = f.model_key AND e.model_version = f.model_version
    AND e.pickup_zone_id IS NOT DISTINCT FROM f.pickup_zone_id AND e.target_pickup_datetime <= f.pickup_datetime
  GROUP BY ALL),
widths AS (SELECT * EXCLUDE (by_size), by_size[(9 * (n_errors + 1) + 9) // 10] AS width FROM known)
SELECT f.*, w.n_errors, f.forecasted_pickups - w.width AS lower, f.forecasted_pickups + w.width AS upper
FROM forecasts f JOIN widths w ON w.model_key = f.model_key AND w.model_version = f.model_version
  AND w.pickup_zone_id IS NOT DISTINCT FROM f.pickup_zone_id AND w.pickup_datetime = f.pickup_datetime
"""
