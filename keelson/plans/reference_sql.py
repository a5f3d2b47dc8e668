"""Reference SQL for the plan functions, written for DuckDB over the raw tables.

Each constant states in plain SQL what one plan function returns, with the raw
tables registered as views under their own names (``engine_readings``,
``voyage_readings``, ``channel_ranges``).  The tests run both and compare.  The
SQL is generated from the fleet preset so column lists never drift from it.
"""

from __future__ import annotations

from keelson import fleet

ENGINE = fleet.ENGINE_CHANNELS
VOYAGE = fleet.VOYAGE_CHANNELS
VOYAGE_KEPT = [c for c in VOYAGE if c not in fleet.SHARED_CHANNELS]
ALIGNED = fleet.aligned_channels()
FEATURES = fleet.model_features()
PRUNED_ENGINE = fleet.pruned(ENGINE)

_LO = "TIMESTAMPTZ '2016-01-31 23:00:00+00'"
_HI = "TIMESTAMPTZ '2018-03-31 23:00:00+00'"
IN_PERIOD = f"datetime > {_LO} AND datetime < {_HI}"
KEY_PRESENT = "vessel_code IS NOT NULL AND datetime IS NOT NULL"


def q(c: str) -> str:
    return f'"{c}"'


def cols(channels) -> str:
    return ", ".join(q(c) for c in channels)


def least_row(channels) -> str:
    order = ", ".join(f"{q(c)} ASC NULLS FIRST" for c in channels)
    return f"QUALIFY row_number() OVER (PARTITION BY vessel_code, datetime ORDER BY {order}) = 1"


def channel_map(channels, value=q) -> str:
    names = ", ".join(f"'{c}'" for c in channels)
    values = ", ".join(f"CAST({value(c)} AS DOUBLE)" for c in channels)
    return f"map([{names}], [{values}]) AS channels"


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END"


def zero(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({q(c)}) THEN 0.0 ELSE {q(c)} END, 0.0)"


def clean_engine(where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return (f"SELECT vessel_code, datetime, {cols(ENGINE)} FROM engine_readings "
            f"WHERE {KEY_PRESENT} AND {IN_PERIOD}{extra} {least_row(ENGINE)}")


def clean_voyage(where: str = "", period: bool = True) -> str:
    extra = f" AND {where}" if where else ""
    per = f" AND {IN_PERIOD}" if period else ""
    return (f"SELECT CAST(vessel_code AS BIGINT) AS vessel_code, datetime, {cols(VOYAGE)} "
            f"FROM voyage_readings WHERE {KEY_PRESENT}{per}{extra} {least_row(VOYAGE)}")


def aligned(where: str = "", period: bool = True, channels=ALIGNED) -> str:
    per = f" AND {IN_PERIOD}" if period else ""
    extra = f" AND {where}" if where else ""
    e = (f"SELECT vessel_code, datetime, {cols(ENGINE)} FROM engine_readings "
         f"WHERE {KEY_PRESENT}{per}{extra} {least_row(ENGINE)}")
    v = clean_voyage(where, period)
    return (f"SELECT e.vessel_code, e.datetime, {', '.join('e.' + q(c) for c in ENGINE)}, "
            f"{', '.join('v.' + q(c) for c in VOYAGE_KEPT)} "
            f"FROM ({e}) e JOIN ({v}) v ON e.vessel_code = v.vessel_code AND e.datetime = v.datetime")


TRAINING = "vessel_code IN (6, 7, 8)"
SCORED = "vessel_code IN (5)"

SCAN_ENGINE_FEED_SQL = f"SELECT vessel_code, datetime, {channel_map(ENGINE)} FROM ({clean_engine()})"

SCAN_VOYAGE_FEED_SQL = clean_voyage()

TIME_WINDOW_SQL = (f"SELECT vessel_code, datetime, {channel_map(ENGINE)} FROM engine_readings "
                   f"WHERE {IN_PERIOD}")

DEDUP_ENGINE_READINGS_SQL = (f"SELECT vessel_code, datetime, {channel_map(ENGINE)} FROM ("
                             f"SELECT * FROM engine_readings {least_row(ENGINE)})")

DEDUP_VOYAGE_READINGS_SQL = (f"SELECT CAST(vessel_code AS BIGINT) AS vessel_code, datetime, {cols(VOYAGE)} "
                             f"FROM voyage_readings {least_row(VOYAGE)}")

DROP_SHARED_CHANNELS_SQL = f"SELECT vessel_code, datetime, {cols(VOYAGE_KEPT)} FROM voyage_readings"

PRUNE_CHANNELS_SQL = f"SELECT vessel_code, datetime, {channel_map(PRUNED_ENGINE)} FROM engine_readings"

ALIGN_FEEDS_SQL = (f"SELECT vessel_code, datetime, {channel_map(ENGINE + VOYAGE_KEPT)} "
                   f"FROM ({aligned(period=False)})")

UNION_FLEET_SQL = (f"SELECT vessel_code, datetime, {channel_map(ENGINE)} FROM engine_readings "
                   f"WHERE vessel_code IS NOT NULL")

TRAINING_TABLE_SQL = f"SELECT vessel_code, datetime, {channel_map(ALIGNED)} FROM ({aligned(TRAINING)})"

SCORING_TABLE_SQL = f"SELECT vessel_code, datetime, {channel_map(ALIGNED)} FROM ({aligned(SCORED)})"

ALIGNED_FLEET_READINGS_SQL = (f"SELECT vessel_code, datetime, {channel_map(ALIGNED, zero)} "
                              f"FROM ({aligned()})")

UNDERWAY_FILTER_SQL = (f"SELECT vessel_code, datetime, {channel_map(ALIGNED)} FROM ({aligned(TRAINING)}) "
                       f"WHERE speed_overground > 10 AND NOT isnan(speed_overground)")

SELECT_FEATURES_SQL = f"SELECT {channel_map(FEATURES)} FROM ({aligned(TRAINING)})"

ZERO_FILL_SQL = f"SELECT vessel_code, datetime, {channel_map(ENGINE, zero)} FROM engine_readings"


def _range(c: str, bound: str) -> str:
    return f"(SELECT {bound} FROM channel_ranges WHERE channel = '{c}')"


def clipped(c: str) -> str:
    lo, hi = _range(c, "low"), _range(c, "high")
    return (f"CASE WHEN isnan({q(c)}) THEN {q(c)} WHEN {q(c)} < {lo} THEN {lo} "
            f"WHEN {q(c)} > {hi} THEN {hi} ELSE {q(c)} END")


CLIP_ALL_SQL = f"SELECT vessel_code, datetime, {channel_map(ENGINE, clipped)} FROM engine_readings"

_SELECTED = ["foInTemp", "cylExhGasOutTempNo1", "cylExhGasOutTempNo2", "rpm", "tcRPMNo4"]
CLIP_SELECTED_SQL = ("SELECT vessel_code, datetime, "
                     + ", ".join(f"CAST({clipped(c)} AS DOUBLE) AS {q(c)}" for c in _SELECTED)
                     + " FROM engine_readings")

_EXHAUST = [f"cylExhGasOutTempNo{i}" for i in range(1, 11)]
ROW_MEAN_SQL = (f"SELECT vessel_code, datetime, ({' + '.join(q(c) for c in _EXHAUST)}) / 10.0 AS exh_mean "
                f"FROM engine_readings")


def _banks():
    members = {p: [c for c in PRUNED_ENGINE if c.startswith(p)] for p in fleet.BANK_PREFIXES}
    taken = {c for m in members.values() for c in m}
    return members, [c for c in PRUNED_ENGINE if c not in taken]


def _collapse(skipna: bool) -> str:
    members, rest = _banks()
    outs = []
    for p, m in members.items():
        if not skipna:
            outs.append(f"({' + '.join(q(c) for c in m)}) / {float(len(m))} AS {q(p)}")
        elif p in fleet.MAX_BANKS:
            outs.append(f"greatest({', '.join(nan_null(c) for c in m)}) AS {q(p)}")
        else:
            total = " + ".join(f"coalesce({nan_null(c)}, 0.0)" for c in m)
            count = " + ".join(f"CASE WHEN {nan_null(c)} IS NULL THEN 0 ELSE 1 END" for c in m)
            outs.append(f"CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END AS {q(p)}")
    return f"SELECT vessel_code, datetime, {cols(rest)}, {', '.join(outs)} FROM engine_readings"


COLLAPSE_BANKS_SQL = _collapse(False)
COLLAPSE_BANKS_SKIPNA_SQL = _collapse(True)

SELECT_SENSOR_BANK_SQL = ("SELECT vessel_code, datetime, "
                          + cols([c for c in ENGINE if c.startswith("cylExhGasOutTempN")])
                          + " FROM engine_readings")

MINMAX_SCALE_SQL = f"""
WITH x AS (SELECT vessel_code, datetime, rpm, {nan_null('rpm')} AS v FROM engine_readings),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM x)
SELECT vessel_code, datetime, rpm,
       CASE WHEN v IS NULL THEN NULL WHEN hi = lo THEN -1.0
            ELSE -1.0 + 2.0 * (v - lo) / (hi - lo) END AS rpm_scaled
FROM x, s"""

_STATS = ["rpm", "power", "foInTemp", "cylExhGasOutTempNo1"]


def _stat_cols(channels) -> str:
    return ", ".join(f"avg({nan_null(c)}) AS {q(c)}, stddev_samp({nan_null(c)}) AS {q(c + '_stddev')}"
                     for c in channels)


CHANNEL_STATS_SQL = f"SELECT {_stat_cols(_STATS)} FROM ({clean_engine()})"

PER_VESSEL_CHANNEL_STATS_SQL = (f"SELECT vessel_code, count(*) AS n_rows, {_stat_cols(_STATS)} "
                                f"FROM ({clean_engine()}) GROUP BY vessel_code")

SERIES_LENGTH_SQL = (f"SELECT vessel_code, count(DISTINCT datetime) AS n_rows FROM engine_readings "
                     f"WHERE {KEY_PRESENT} AND {IN_PERIOD} GROUP BY vessel_code")

_SCALED = ["rpm", "power", "foInTemp"]


def _standardize(rows_where: str) -> str:
    stats = ", ".join(f"avg({nan_null(c)}) AS {q('m_' + c)}, stddev_samp({nan_null(c)}) AS {q('s_' + c)}"
                      for c in _SCALED)
    shown = ", ".join(f"{nan_null(c)} AS {q(c)}" for c in _SCALED)
    norms = ", ".join(
        f"CASE WHEN {q('s_' + c)} IS NULL OR {q('s_' + c)} = 0 THEN NULL "
        f"ELSE ({nan_null(c)} - {q('m_' + c)}) / {q('s_' + c)} END AS {q(c + '_norm')}" for c in _SCALED)
    return (f"WITH s AS (SELECT {stats} FROM ({clean_engine(TRAINING)})), "
            f"r AS ({clean_engine(rows_where)}) "
            f"SELECT vessel_code, datetime, {shown}, {norms} FROM r, s")


STANDARDIZE_SQL = _standardize(TRAINING)
STANDARDIZE_HOLDOUT_SQL = _standardize(SCORED)

POOLED_ZSCORE_SQL = f"""
WITH r AS ({clean_engine()}),
cells AS (SELECT vessel_code, v FROM r, UNNEST([{', '.join(nan_null(c) for c in _EXHAUST)}]) AS t(v)),
s AS (SELECT vessel_code, avg(v) AS mean, stddev_pop(v) AS stddev FROM cells GROUP BY vessel_code)
SELECT r.vessel_code, r.datetime,
       [{', '.join(f'CASE WHEN s.stddev <> 0 THEN ({nan_null(c)} - s.mean) / s.stddev END' for c in _EXHAUST)}] AS z,
       s.mean, s.stddev
FROM r JOIN s USING (vessel_code)"""

REGRESSION_RMSE_SQL = f"""
SELECT count(*) AS n_rows, sqrt(avg((stw - speed_overground) * (stw - speed_overground))) AS rmse
FROM ({clean_voyage()})
WHERE stw IS NOT NULL AND NOT isnan(stw) AND speed_overground IS NOT NULL AND NOT isnan(speed_overground)"""

ALIGNMENT_COVERAGE_SQL = f"""
WITH e AS (SELECT vessel_code, datetime FROM engine_readings WHERE vessel_code IS NOT NULL),
v AS (SELECT CAST(vessel_code AS BIGINT) AS vessel_code, datetime FROM voyage_readings WHERE vessel_code IS NOT NULL),
ek AS (SELECT DISTINCT vessel_code, datetime FROM e WHERE {IN_PERIOD}),
vk AS (SELECT DISTINCT vessel_code, datetime FROM v WHERE {IN_PERIOD}),
ids AS (SELECT vessel_code FROM e UNION SELECT vessel_code FROM v)
SELECT ids.vessel_code,
       (SELECT count(*) FROM e WHERE e.vessel_code = ids.vessel_code) AS engine_raw,
       (SELECT count(*) FROM ek WHERE ek.vessel_code = ids.vessel_code) AS engine_kept,
       (SELECT count(*) FROM v WHERE v.vessel_code = ids.vessel_code) AS voyage_raw,
       (SELECT count(*) FROM vk WHERE vk.vessel_code = ids.vessel_code) AS voyage_kept,
       (SELECT count(*) FROM ek JOIN vk USING (vessel_code, datetime) WHERE ek.vessel_code = ids.vessel_code) AS aligned
FROM ids"""

RANGE_VIOLATIONS_SQL = f"""
WITH e AS ({clean_engine()}),
v AS ({clean_voyage()}),
cells AS (
  SELECT vessel_code, channel, value FROM (UNPIVOT e ON {cols(ENGINE)} INTO NAME channel VALUE value)
  UNION ALL
  SELECT vessel_code, channel, value FROM (UNPIVOT v ON {cols(VOYAGE)} INTO NAME channel VALUE value)
)
SELECT c.vessel_code, c.channel, count(*) AS n_values,
       count(*) FILTER (WHERE c.value < r.low) AS n_below,
       count(*) FILTER (WHERE c.value > r.high) AS n_above
FROM cells c JOIN channel_ranges r ON c.channel = r.channel
WHERE c.value IS NOT NULL AND NOT isnan(c.value)
GROUP BY c.vessel_code, c.channel
HAVING count(*) FILTER (WHERE c.value < r.low OR c.value > r.high) > 0"""

DUPLICATE_CONFLICTS_SQL = f"""
SELECT vessel_code, datetime, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM (SELECT vessel_code, datetime, {cols(ENGINE)}, count(*) AS n FROM engine_readings
      WHERE {KEY_PRESENT} GROUP BY ALL)
GROUP BY vessel_code, datetime HAVING sum(n) >= 2"""

QUARANTINE_BAD_READINGS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN vessel_code IS NULL OR datetime IS NULL THEN 'null_key'
                 WHEN NOT ({IN_PERIOD}) THEN 'outside_window' END AS early
  FROM engine_readings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vessel_code, datetime
                               ORDER BY {', '.join(f'{q(c)} ASC NULLS FIRST' for c in ENGINE)}) AS rn
  FROM r WHERE early IS NULL)
SELECT vessel_code, datetime, early AS reason, {channel_map(ENGINE)} FROM r WHERE early IS NOT NULL
UNION ALL
SELECT vessel_code, datetime, 'duplicate' AS reason, {channel_map(ENGINE)} FROM ranked WHERE rn > 1"""

LATEST_VESSEL_STATE_SQL = f"""
SELECT vessel_code, datetime, latitude, longitude, speed_overground, direction
FROM ({clean_voyage()})
QUALIFY row_number() OVER (PARTITION BY vessel_code ORDER BY datetime DESC) = 1"""

WRITE_PREDICTIONS_SQL = (f"SELECT vessel_code, datetime, speed_overground, stw AS predictions "
                         f"FROM ({clean_voyage()})")

CURATE_FEEDS_SQL = SCAN_ENGINE_FEED_SQL


def _filled(c: str) -> str:
    part = "PARTITION BY vessel_code ORDER BY datetime"
    v = nan_null(c)
    return (f"coalesce(last_value({v} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({v} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))")


GAP_FILL_SQL = (f"SELECT vessel_code, datetime, "
                f"map([{', '.join(repr(c) for c in ENGINE)}], [{', '.join(_filled(c) for c in ENGINE)}]) AS channels "
                f"FROM ({clean_engine()})")

PROJECT_MODEL_INPUT_SQL = (f"SELECT vessel_code, datetime, {zero(fleet.LABEL)} AS speed_overground, "
                           f"[{', '.join(zero(c) for c in FEATURES)}] AS features FROM ({aligned(TRAINING)})")

ASSEMBLE_FEATURES_SQL = (f"SELECT vessel_code, datetime, "
                         f"[{', '.join(f'coalesce({q(c)}, CAST(' + chr(39) + 'NaN' + chr(39) + ' AS DOUBLE))' for c in FEATURES)}] AS features, "
                         f"{channel_map(ALIGNED)} FROM ({aligned(TRAINING)})")


def _sequence(start: int, end: int | None, length: int = fleet.SEQUENCE_LENGTH) -> str:
    e = "n" if end is None else f"least(n, {end})"
    return f"""
WITH base AS ({clean_engine()}),
filled AS (SELECT vessel_code, datetime, {_filled('rpm')} AS rpm FROM base),
series AS (SELECT vessel_code, datetime, rpm,
                  row_number() OVER (PARTITION BY vessel_code ORDER BY datetime) - 1 AS pos,
                  count(*) OVER (PARTITION BY vessel_code) AS n
           FROM filled WHERE rpm IS NOT NULL),
bounds AS (SELECT *, {e} - {length} - 1 AS b FROM series),
weighted AS (SELECT *, greatest(0, least(pos, b) - greatest({start}, pos - {length - 1}) + 1) AS w
             FROM bounds WHERE pos >= {start} AND pos < {e}),
stats AS (SELECT vessel_code, sum(w * rpm) / sum(w) AS m,
                 CASE WHEN min(rpm) = max(rpm) THEN 0.0
                      ELSE sqrt(greatest(sum(w * rpm * rpm) / sum(w) - pow(sum(w * rpm) / sum(w), 2), 0.0)) END AS s
          FROM weighted WHERE w > 0 GROUP BY vessel_code),
windows AS (SELECT vessel_code, datetime, pos, b,
                   list(rpm) OVER (PARTITION BY vessel_code ORDER BY pos
                                   ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS seq
            FROM weighted)
SELECT w.vessel_code, w.datetime AS start_time,
       list_transform(w.seq[1:{length - 1}], lambda x: CASE WHEN s.s <> 0 THEN (x - s.m) / s.s END) AS x,
       CASE WHEN s.s <> 0 THEN (w.seq[{length}] - s.m) / s.s END AS y
FROM windows w JOIN stats s USING (vessel_code)
WHERE w.pos >= {start} AND w.pos <= w.b"""


SEQUENCE_SAMPLES_SQL = _sequence(0, None)
SEQUENCE_SAMPLES_RANGE_SQL = _sequence(100, 600)

# Query name -> reference SQL, for the queries whose result SQL can state exactly.
READING_GAPS_SQL = f"""
WITH times AS (
  SELECT DISTINCT 'engine' AS feed, CAST(vessel_code AS BIGINT) AS vessel_code, datetime
  FROM engine_readings WHERE {KEY_PRESENT} AND {IN_PERIOD}
  UNION ALL SELECT DISTINCT 'voyage', CAST(vessel_code AS BIGINT), datetime
  FROM voyage_readings WHERE {KEY_PRESENT} AND {IN_PERIOD}),
gaps AS (
  SELECT feed, vessel_code, lag(datetime) OVER (PARTITION BY feed, vessel_code ORDER BY datetime) AS gap_start,
         datetime AS gap_end FROM times)
SELECT g.feed, g.vessel_code, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0,
       count(o.datetime)
FROM gaps g LEFT JOIN times o ON o.vessel_code = g.vessel_code AND o.feed <> g.feed
  AND o.datetime > gap_start AND o.datetime < gap_end
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800000000 GROUP BY ALL"""

SPEED_POWER_CURVE_SQL = f"""
SELECT vessel_code, CAST(floor(speed_overground) AS BIGINT) AS speed_band, count(*),
       median({nan_null('power')}), median({nan_null('foVolConsumption')})
FROM ({aligned()}) WHERE speed_overground BETWEEN 0 AND 28 GROUP BY 1, 2"""

_BANK_CELLS = ", ".join(f"{{'bank': '{p}', 'sensor': '{c}', 'value': {nan_null(c)}}}"
                        for p in fleet.BANK_PREFIXES for c in ENGINE if c.startswith(p))

SENSOR_DRIFT_SQL = f"""
WITH cells AS (
  SELECT vessel_code, CAST(date_trunc('month', datetime) AS DATE) AS month, unnest([{_BANK_CELLS}]) AS s
  FROM ({clean_engine()})),
sensors AS (
  SELECT vessel_code, month, s.bank AS bank, s.sensor AS sensor, count(s.value) AS n_values, median(s.value) AS middle
  FROM cells GROUP BY 1, 2, 3, 4 HAVING 2 * count(s.value) >= count(*))
SELECT vessel_code, month, bank, sensor, n_values, middle, round(middle - median(middle) OVER siblings, 6),
       round(max(middle) OVER siblings - min(middle) OVER siblings, 6)
FROM sensors WINDOW siblings AS (PARTITION BY vessel_code, month, bank)"""

# Each row's speed, filled within its voyage, times the hours to the voyage's next row.
VOYAGE_REPORT_SQL = f"""
WITH readings AS (
  SELECT vessel_code, datetime, CASE WHEN speed_overground BETWEEN 0 AND 28 THEN speed_overground END AS speed,
         CASE WHEN "foVolConsumption" BETWEEN 0 AND 150 THEN "foVolConsumption" END AS fuel,
         coalesce(epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY vessel_code ORDER BY datetime)) > 6 * 3600000000, true) AS begins
  FROM ({aligned(channels=ENGINE + VOYAGE_KEPT)})
), voyages AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY vessel_code ORDER BY datetime) AS voyage FROM readings
), filled AS (
  SELECT *, coalesce(last_value(speed IGNORE NULLS) OVER (v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     first_value(speed IGNORE NULLS) OVER (v ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS held,
         (epoch_us(lead(datetime) OVER v) - epoch_us(datetime)) / 3600000000.0 AS hours
  FROM voyages WINDOW v AS (PARTITION BY vessel_code, voyage ORDER BY datetime)
)
SELECT vessel_code, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS n_rows,
       sum(held * coalesce(hours, 0)) AS distance_nm, avg(speed) AS mean_speed, avg(fuel) AS mean_fuel
FROM filled GROUP BY vessel_code, voyage
"""


def _hourly(feed: str, channels, count: str) -> str:
    latest = ", ".join(f"arg_max({q(c)}, datetime) FILTER (WHERE NOT isnan({q(c)})) AS {q(c)}" for c in channels)
    return f"SELECT vessel_code, epoch_us(datetime) // 3600000000 AS hour, count(*) AS {count}, {latest} FROM ({feed}) GROUP BY ALL"


RESAMPLE_HOURLY_SQL = f"""
SELECT vessel_code, to_timestamp(hour * 3600) AS hour, coalesce(engine_rows, 0) AS engine_rows, coalesce(voyage_rows, 0) AS voyage_rows,
       {channel_map(ENGINE + VOYAGE_KEPT)}
FROM ({_hourly(clean_engine(), ENGINE, "engine_rows")}) FULL JOIN ({_hourly(clean_voyage(), VOYAGE_KEPT, "voyage_rows")}) USING (vessel_code, hour)
"""

ALIGN_FEEDS_NEAREST_SQL = f"""
WITH e AS (SELECT vessel_code, datetime, {cols(ENGINE)} FROM engine_readings WHERE {KEY_PRESENT} {least_row(ENGINE)}),
v AS (SELECT vessel_code AS vessel, datetime AS voyage_datetime, {cols(VOYAGE_KEPT)} FROM ({clean_voyage(period=False)}))
SELECT vessel_code, datetime, voyage_datetime, {channel_map(ENGINE + VOYAGE_KEPT)}
FROM e JOIN v ON vessel = vessel_code AND voyage_datetime BETWEEN datetime - INTERVAL 10 MINUTE AND datetime + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY vessel_code, datetime ORDER BY abs(epoch_us(voyage_datetime) - epoch_us(datetime)), voyage_datetime) = 1"""

FROZEN_CHANNELS_SQL = f"""
WITH cells AS (SELECT * FROM (UNPIVOT ({clean_engine()}) ON {cols(ENGINE)} INTO NAME channel VALUE value) WHERE NOT isnan(value)),
marked AS (SELECT *, coalesce(value <> lag(value) OVER (PARTITION BY vessel_code, channel ORDER BY datetime), true) AS fresh FROM cells),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY vessel_code, channel ORDER BY datetime) AS stretch FROM marked),
stretches AS (SELECT vessel_code, channel, count(*) AS n, min(datetime) AS first_time, max(datetime) AS last_time, any_value(value) + 0.0 AS value
              FROM numbered GROUP BY vessel_code, channel, stretch)
SELECT vessel_code, channel, CAST(sum(n) OVER (PARTITION BY vessel_code, channel) AS BIGINT), n, first_time, last_time, value
FROM stretches QUALIFY row_number() OVER (PARTITION BY vessel_code, channel ORDER BY n DESC, first_time) = 1"""

REDUNDANT_CHANNELS_SQL = f"""
WITH cells AS (SELECT * FROM (UNPIVOT (SELECT vessel_code, datetime, {cols(FEATURES)} FROM ({aligned()})) ON {cols(FEATURES)} INTO NAME channel VALUE value)
               WHERE isfinite(value) AND value NOT IN (-1, 9999, 65535))
SELECT a.channel, b.channel, count(*), corr(a.value, b.value)
FROM cells a JOIN cells b ON a.vessel_code = b.vessel_code AND a.datetime = b.datetime AND a.channel < b.channel
GROUP BY 1, 2 HAVING count(*) > 1 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(corr(a.value, b.value)) >= 0.95"""

BY_QUERY = {
    "align_feeds_nearest": ALIGN_FEEDS_NEAREST_SQL,
    "frozen_channels": FROZEN_CHANNELS_SQL,
    "redundant_channels": REDUNDANT_CHANNELS_SQL,
    "scan_engine_feed": SCAN_ENGINE_FEED_SQL,
    "scan_voyage_feed": SCAN_VOYAGE_FEED_SQL,
    "time_window": TIME_WINDOW_SQL,
    "dedup_engine_readings": DEDUP_ENGINE_READINGS_SQL,
    "dedup_voyage_readings": DEDUP_VOYAGE_READINGS_SQL,
    "drop_shared_channels": DROP_SHARED_CHANNELS_SQL,
    "prune_channels": PRUNE_CHANNELS_SQL,
    "align_feeds": ALIGN_FEEDS_SQL,
    "union_fleet": UNION_FLEET_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "scoring_table": SCORING_TABLE_SQL,
    "aligned_fleet_readings": ALIGNED_FLEET_READINGS_SQL,
    "underway_filter": UNDERWAY_FILTER_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "zero_fill": ZERO_FILL_SQL,
    "clip_all": CLIP_ALL_SQL,
    "clip_selected": CLIP_SELECTED_SQL,
    "row_mean": ROW_MEAN_SQL,
    "collapse_banks": COLLAPSE_BANKS_SQL,
    "collapse_banks_skipna": COLLAPSE_BANKS_SKIPNA_SQL,
    "select_sensor_bank": SELECT_SENSOR_BANK_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "voyage_report": VOYAGE_REPORT_SQL,
    "resample_hourly": RESAMPLE_HOURLY_SQL,
    "speed_power_curve": SPEED_POWER_CURVE_SQL,
    "sensor_drift": SENSOR_DRIFT_SQL,
    "curate_feeds": CURATE_FEEDS_SQL,
    "gap_fill": GAP_FILL_SQL,
    "project_model_input": PROJECT_MODEL_INPUT_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
}


# Streaming jobs keep the first arrival of each key in file order, and the
# incremental merge splits the feed by file order, so their reference SQL reads
# the feed files directly with their row numbers.
# ``{engine}`` and ``{voyage}`` stand for the feed files' paths.

def first_arrival(source: str, channels, widen: bool = False) -> str:
    key = "CAST(vessel_code AS BIGINT) AS vessel_code" if widen else "vessel_code"
    return (f"SELECT {key}, datetime, {cols(channels)} "
            f"FROM read_parquet('{source}', file_row_number = true, filename = true) "
            f"WHERE {KEY_PRESENT} AND {IN_PERIOD} "
            f"QUALIFY row_number() OVER (PARTITION BY vessel_code, datetime ORDER BY filename, file_row_number) = 1")


STREAM_DEDUP_ENGINE_SQL = (f"SELECT vessel_code, datetime, {channel_map(ENGINE)} "
                           f"FROM ({first_arrival('{engine}', ENGINE)})")

STREAM_DEDUP_VOYAGE_SQL = first_arrival("{voyage}", VOYAGE, widen=True)

STREAM_ALIGN_FEEDS_SQL = (
    f"SELECT e.vessel_code, e.datetime, {channel_map(ALIGNED)} "
    f"FROM ({first_arrival('{engine}', ENGINE)}) e "
    f"JOIN (SELECT * EXCLUDE (rpm, power) FROM ({first_arrival('{voyage}', VOYAGE, widen=True)})) v "
    f"ON e.vessel_code = v.vessel_code AND e.datetime = v.datetime")

STREAM_RANGE_ALERTS_SQL = f"""
WITH e AS ({first_arrival('{engine}', ENGINE)}),
cells AS (SELECT vessel_code, datetime, channel, value FROM (UNPIVOT e ON {cols(ENGINE)} INTO NAME channel VALUE value))
SELECT c.vessel_code, c.datetime, c.channel, c.value, r.low, r.high
FROM cells c JOIN channel_ranges r ON c.channel = r.channel
WHERE c.value IS NOT NULL AND NOT isnan(c.value) AND (c.value < r.low OR c.value > r.high)"""

STREAM_LATEST_VESSEL_STATE_SQL = f"""
SELECT vessel_code, datetime, latitude, longitude, speed_overground, direction
FROM ({first_arrival('{voyage}', VOYAGE, widen=True)})
QUALIFY row_number() OVER (PARTITION BY vessel_code ORDER BY datetime DESC) = 1"""

STREAMS = {
}


def _merge_batch(source: str, first: bool) -> str:
    half = f"file_row_number < (SELECT count(*) FROM read_parquet('{source}')) // 2"
    cond = half if first else f"NOT ({half})"
    return (f"SELECT vessel_code, datetime, {cols(ENGINE)} "
            f"FROM read_parquet('{source}', file_row_number = true) "
            f"WHERE {cond} AND {KEY_PRESENT} AND {IN_PERIOD} {least_row(ENGINE)}")


# Upsert of the second half of the engine file (in row order) into the first half.
INCREMENTAL_MERGE_READINGS_SQL = f"""
WITH b1 AS ({_merge_batch('{engine}', True)}),
b2 AS ({_merge_batch('{engine}', False)}),
merged AS (
  SELECT * FROM b1 WHERE NOT EXISTS (
    SELECT 1 FROM b2 WHERE b2.vessel_code = b1.vessel_code AND b2.datetime = b1.datetime)
  UNION ALL SELECT * FROM b2)
SELECT vessel_code, datetime, {channel_map(ENGINE)} FROM merged"""

STREAMS["incremental_merge_readings"] = INCREMENTAL_MERGE_READINGS_SQL
