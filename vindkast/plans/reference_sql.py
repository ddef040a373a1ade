"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is one SELECT over the input tables registered as views under their own
names (``sites``, ``sensors``, ``offsets``, ``mast_log``, ``mast_wind``, ``station_obs``,
``station_wind``, ``model_grid``). They are written independently of the Spark code:
plain CTEs, window functions and list lambdas, with the same rules stated in the job
docstrings.
"""

from __future__ import annotations

_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_TS_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def _fin(x: str) -> str:
    """A text field as a finite double, else NULL."""
    return f"(CASE WHEN isfinite(try_cast(trim({x}) AS DOUBLE)) THEN try_cast(trim({x}) AS DOUBLE) END)"


def _ts(x: str, rx: str = _TS) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{rx}') THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END)"


def _bucket10(ts: str = "ts") -> str:
    return f"(date_trunc('hour', {ts}) + to_minutes(CAST((minute({ts}) // 10) * 10 AS BIGINT)))"


def _sector(d: str) -> str:
    return f"CAST((((CAST(floor(({d} + 11.25) / 22.5) AS BIGINT)) % 16) + 16) % 16 AS INTEGER)"


def _speed_class(s: str) -> str:
    return f"(CASE WHEN {s} >= 0.5 THEN CAST(least(floor(({s} - 0.5) / 2.0), 7) AS INTEGER) END)"


def _interp(z: str, v: str, h: str, lapse: float) -> str:
    k = f"len(list_filter({z}, lambda x: x <= {h}))"
    return (
        f"(CASE WHEN {k} = 0 THEN {v}[1] + {lapse} * ({z}[1] - {h}) "
        f"WHEN {z}[{k}] = {h} THEN {v}[{k}] "
        f"WHEN {k} >= len({z}) THEN NULL "
        f"ELSE {v}[{k}] + ({v}[{k} + 1] - {v}[{k}]) * ({h} - {z}[{k}]) / ({z}[{k} + 1] - {z}[{k}]) END)"
    )


MAST_LOG_CTES = rf"""
mast_split AS (
  SELECT site, file_name, line_no, line, string_split(line, ',') AS f FROM mast_log
),
mast_fields AS (
  SELECT site, file_name, line_no, line, len(f) AS nf,
         regexp_full_match(line, '\s*') AS blank,
         coalesce(regexp_full_match(f[3], '\s*'), false) AS third_blank,
         {_ts('trim(f[1])')} AS ts,
         trim(f[2]) AS field2,
         {_fin("ltrim(f[3], ' T:')")} AS temp_v,
         string_split(regexp_replace(substring(trim(f[2]), 2), '([+-])', '|\1', 'g'), '|') AS tok0
  FROM mast_split
),
mast_tokens AS (
  SELECT *, CASE WHEN len(tok0) > 1 AND tok0[1] = '' THEN tok0[2:] ELSE tok0 END AS tok FROM mast_fields
),
mast_vals AS (
  SELECT *, len(tok) AS nt,
         list_transform(tok, lambda t: CASE WHEN isfinite(try_cast(trim(t) AS DOUBLE)) THEN try_cast(trim(t) AS DOUBLE) END) AS v,
         (nf = 2 OR (nf = 3 AND third_blank)) AS wind_shape
  FROM mast_tokens
),
mast_kind AS (
  SELECT *,
    CASE WHEN ts IS NOT NULL AND nf = 3 AND NOT third_blank AND temp_v IS NOT NULL THEN 'temp'
         WHEN ts IS NOT NULL AND wind_shape AND nt >= 6
              AND v[1] IS NOT NULL AND v[2] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL
         THEN 'wind' END AS kind
  FROM mast_vals
),
mast_temps AS (
  SELECT site, file_name, line_no, ts, field2 AS sensor_id, temp_v AS temp_c FROM mast_kind WHERE kind = 'temp'
),
mast_winds AS (
  SELECT site, file_name, line_no, ts, substring(field2, 1, 1) AS sensor_id, v[1] AS speed_ms, v[2] AS dir_deg,
         v[3] AS temp_c, v[4] AS u_ms, v[5] AS v_ms, tok[6] AS aux
  FROM mast_kind WHERE kind = 'wind'
)"""

READINGS_CTES = rf"""
temp_sensors AS (
  SELECT DISTINCT site, sensor_id, height_m, cal_slope, cal_offset FROM sensors WHERE kind = 'temp'
),
temp_readings AS (
  SELECT r.site, r.sensor_id, s.height_m, r.ts, r.temp_c - (s.cal_slope * r.temp_c + s.cal_offset) AS temp_c,
         r.temp_c AS raw_c
  FROM (SELECT DISTINCT site, ts, sensor_id, temp_c FROM mast_temps) r
  JOIN temp_sensors s USING (site, sensor_id)
  WHERE r.temp_c > -17 AND r.temp_c < 40
),
wind_readings AS (
  SELECT r.site, r.sensor_id, s.height_m, r.ts, r.speed_ms, r.dir_deg, r.u_ms, r.v_ms
  FROM (SELECT DISTINCT site, ts, sensor_id, speed_ms, dir_deg, temp_c, u_ms, v_ms, aux FROM mast_winds) r
  JOIN (SELECT DISTINCT site, sensor_id, height_m FROM sensors WHERE kind = 'wind') s USING (site, sensor_id)
  WHERE r.speed_ms < 15
)"""

FEED_CTES = rf"""
feed_split AS (SELECT site, file_name, line_no, line, string_split(line, ',') AS f FROM mast_wind),
feed_parsed AS (
  SELECT site, file_name, line_no, len(f) AS nf, {_ts('trim(f[1])', _TS_ISO)} AS ts,
         {_fin('f[2]')} AS speed_ms, {_fin('f[3]')} AS dir_deg, {_fin('f[4]')} AS lv
  FROM feed_split
),
feed AS (
  SELECT site, file_name, line_no, ts, speed_ms, dir_deg,
         CASE WHEN lv = floor(lv) THEN CAST(lv AS INTEGER) END AS level
  FROM feed_parsed WHERE nf = 4 AND ts IS NOT NULL
),
feed_readings AS (
  SELECT r.site, s.height_m, r.ts, r.speed_ms, r.dir_deg
  FROM (SELECT DISTINCT site, ts, level, speed_ms, dir_deg FROM feed) r
  JOIN (SELECT DISTINCT site, sensor_id, height_m FROM sensors WHERE kind = 'level') s
    ON r.site = s.site AND CAST(r.level AS VARCHAR) = s.sensor_id
  WHERE r.speed_ms < 15
),
feed_means AS (
  SELECT site, height_m, {_bucket10()} AS ts, avg(speed_ms) AS speed_ms,
         avg(sin(radians(dir_deg))) AS ms, avg(cos(radians(dir_deg))) AS mc, count(*) AS n
  FROM feed_readings GROUP BY ALL
),
feed_dirs AS (
  SELECT site, height_m, ts, speed_ms, n,
         CASE WHEN sqrt(ms * ms + mc * mc) >= 1e-9
              THEN ((round(degrees(atan2(ms, mc)), 9) % 360) + 360) % 360 END AS dir_deg
  FROM feed_means
)"""

STATION_CTES = rf"""
obs_split AS (SELECT file_name, line_no, string_split(line, ';') AS f FROM station_obs),
obs_parsed AS (
  SELECT file_name, line_no, len(f) AS nf, trim(f[1]) AS station_id, {_ts('trim(f[2])')} AS ts,
         {_fin('f[3]')} AS dir_deg, {_fin('f[4]')} AS speed_ms, {_fin('f[5]')} AS temp_2m_c, {_fin('f[6]')} AS temp_10m_c
  FROM obs_split
),
obs AS (
  SELECT file_name, line_no, station_id, ts, dir_deg, speed_ms, temp_2m_c, temp_10m_c
  FROM obs_parsed WHERE nf = 6 AND regexp_full_match(station_id, '\d+') AND ts IS NOT NULL
),
obs_latest AS (
  SELECT * FROM obs
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY file_name DESC, line_no DESC) = 1
),
station_site AS (SELECT DISTINCT site, station_id FROM sites WHERE station_id IS NOT NULL),
obs_complete AS (
  SELECT s.site, l.* FROM obs_latest l JOIN station_site s USING (station_id)
  WHERE dir_deg IS NOT NULL AND speed_ms IS NOT NULL AND temp_2m_c IS NOT NULL AND temp_10m_c IS NOT NULL
),
sw_split AS (SELECT file_name, line_no, string_split(line, ';') AS f FROM station_wind),
sw_parsed AS (
  SELECT file_name, line_no, len(f) AS nf, nullif(regexp_extract(f[1], '^\s*(\d+)', 1), '') AS station_id,
         {_ts('trim(f[2])')} AS ts, {_fin('f[3]')} AS dir_deg, {_fin('f[4]')} AS speed_ms
  FROM sw_split
),
sw AS (
  SELECT file_name, line_no, station_id, ts, dir_deg, speed_ms FROM sw_parsed
  WHERE nf = 4 AND station_id IS NOT NULL AND ts IS NOT NULL
)"""

# Of differing copies of a time step the greatest counts, compared column by column.
GREATEST_COPY_SQL = """
SELECT * FROM model_grid QUALIFY row_number() OVER (PARTITION BY ts, j, i ORDER BY
  lat DESC NULLS LAST, lon DESC NULLS LAST, terrain_m DESC NULLS LAST, alpha_rad DESC NULLS LAST, t2_k DESC NULLS LAST,
  u10_ms DESC NULLS LAST, v10_ms DESC NULLS LAST, theta_pert_k DESC NULLS LAST, p_pert_pa DESC NULLS LAST,
  p_base_pa DESC NULLS LAST, ph_pert DESC NULLS LAST, ph_base DESC NULLS LAST, u_west DESC NULLS LAST,
  u_east DESC NULLS LAST, v_south DESC NULLS LAST, v_north DESC NULLS LAST) = 1"""

MODEL_CTES = rf"""
cells AS (SELECT DISTINCT j, i, lat, lon FROM model_grid),
nearest AS (
  SELECT site, j, i, dist_km FROM (
    SELECT s.site, c.j, c.i,
           2 * 6371.0 * asin(sqrt(least(pow(sin((radians(c.lat) - radians(s.lat)) / 2), 2)
             + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(s.lon)) / 2), 2), 1.0))) AS dist_km
    FROM sites s CROSS JOIN cells c
  ) WHERE dist_km <= 50
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY dist_km, j, i) = 1
),
stencil AS (
  SELECT n.site, o.gridbox, o.box_order, n.j + o.dj AS j, n.i + o.di AS i
  FROM nearest n JOIN (SELECT DISTINCT site, gridbox, box_order, di, dj FROM offsets) o USING (site)
  WHERE EXISTS (SELECT 1 FROM cells c WHERE c.j = n.j + o.dj AND c.i = n.i + o.di)
),
grid1 AS ({GREATEST_COPY_SQL}),
site_prof AS (
  SELECT st.site, st.gridbox, st.box_order, g.ts, g.t2_k, g.alpha_rad AS a, g.u10_ms, g.v10_ms,
    list_transform(range(1, len(g.theta_pert_k) + 1),
      lambda k: ((g.ph_pert[k] + g.ph_base[k]) + (g.ph_pert[k + 1] + g.ph_base[k + 1])) / (2 * 9.81) - g.terrain_m) AS z,
    list_transform(range(1, len(g.theta_pert_k) + 1),
      lambda k: (g.theta_pert_k[k] + 300.0) * pow((g.p_pert_pa[k] + g.p_base_pa[k]) / 100000.0, 2.0 / 7.0) - 273.15) AS t,
    list_transform(range(1, len(g.u_west) + 1),
      lambda k: ((g.u_west[k] + g.u_east[k]) / 2.0) * cos(g.alpha_rad) + ((g.v_south[k] + g.v_north[k]) / 2.0) * sin(g.alpha_rad)) AS ue,
    list_transform(range(1, len(g.u_west) + 1),
      lambda k: ((g.v_south[k] + g.v_north[k]) / 2.0) * cos(g.alpha_rad) - ((g.u_west[k] + g.u_east[k]) / 2.0) * sin(g.alpha_rad)) AS ve
  FROM grid1 g JOIN stencil st USING (j, i)
),
model_temp AS (
  SELECT p.site, p.ts, p.gridbox, p.box_order, h.height_m,
         CASE WHEN h.height_m = 2.0 THEN p.t2_k - 273.15 ELSE {_interp('p.z', 'p.t', 'h.height_m', 0.0065)} END AS temp_c
  FROM site_prof p JOIN (SELECT DISTINCT site, height_m FROM sensors WHERE kind = 'temp') h USING (site)
),
model_uv AS (
  SELECT p.site, p.ts, p.gridbox, p.box_order, h.height_m,
         CASE WHEN h.height_m = 10.0 THEN p.u10_ms * cos(p.a) + p.v10_ms * sin(p.a) ELSE {_interp('p.z', 'p.ue', 'h.height_m', 0.0)} END AS ue,
         CASE WHEN h.height_m = 10.0 THEN p.v10_ms * cos(p.a) - p.u10_ms * sin(p.a) ELSE {_interp('p.z', 'p.ve', 'h.height_m', 0.0)} END AS ve
  FROM site_prof p JOIN (SELECT DISTINCT site, height_m FROM sensors WHERE kind = 'wind') h USING (site)
),
model_wind AS (
  SELECT site, ts, gridbox, box_order, height_m, sqrt(ue * ue + ve * ve) AS speed_ms, degrees(atan2(ue, ve)) + 180 AS dir_deg
  FROM model_uv
)"""

PAIR_CTES = rf"""
pairs_mast_temp AS (
  SELECT m.site, m.gridbox, m.height_m, m.ts, o.obs AS obs_temp_c, m.temp_c AS model_temp_c
  FROM (SELECT site, height_m, {_bucket10()} AS ts, avg(temp_c) AS obs FROM temp_readings WHERE minute(ts) < 10 GROUP BY ALL) o
  JOIN model_temp m USING (site, height_m, ts) WHERE m.temp_c IS NOT NULL AND o.obs IS NOT NULL
),
pairs_mast_wind AS (
  SELECT m.site, m.gridbox, m.height_m, m.ts, o.obs AS obs_speed_ms, m.speed_ms AS model_speed_ms
  FROM (SELECT site, height_m, {_bucket10()} AS ts, avg(speed_ms) AS obs FROM wind_readings WHERE minute(ts) < 10 GROUP BY ALL) o
  JOIN model_wind m USING (site, height_m, ts) WHERE m.speed_ms IS NOT NULL AND o.obs IS NOT NULL
),
station_temp_long AS (
  SELECT site, 2.0 AS height_m, ts, temp_2m_c AS temp_c FROM obs_complete
  UNION ALL SELECT site, 10.0 AS height_m, ts, temp_10m_c AS temp_c FROM obs_complete
),
pairs_station_temp AS (
  SELECT m.site, m.gridbox, m.height_m, m.ts, o.temp_c AS obs_temp_c, m.temp_c AS model_temp_c
  FROM station_temp_long o
  JOIN (SELECT DISTINCT site, height_m FROM sensors WHERE kind = 'temp') h USING (site, height_m)
  JOIN model_temp m USING (site, height_m, ts) WHERE m.temp_c IS NOT NULL
),
pairs_station_wind AS (
  SELECT m.site, m.gridbox, m.height_m, m.ts, o.speed_ms AS obs_speed_ms, m.speed_ms AS model_speed_ms
  FROM obs_complete o
  JOIN (SELECT DISTINCT site, height_m FROM sensors WHERE kind = 'wind') h USING (site)
  JOIN model_wind m USING (site, height_m, ts) WHERE m.speed_ms IS NOT NULL
),
all_pairs AS (
  SELECT site, 'temp' AS product, gridbox, height_m, ts, obs_temp_c AS obs, model_temp_c AS model FROM pairs_mast_temp
  UNION ALL SELECT site, 'temp', gridbox, height_m, ts, obs_temp_c, model_temp_c FROM pairs_station_temp
  UNION ALL SELECT site, 'wind_speed', gridbox, height_m, ts, obs_speed_ms, model_speed_ms FROM pairs_mast_wind
  UNION ALL SELECT site, 'wind_speed', gridbox, height_m, ts, obs_speed_ms, model_speed_ms FROM pairs_station_wind
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


def _rose(src: str, keys: str, speed: str = "speed_ms", direction: str = "dir_deg") -> str:
    return f"""
SELECT {keys}, {_sector(direction)} AS sector, {_speed_class(speed)} AS speed_class, count(*) AS n
FROM {src}
WHERE {direction} BETWEEN 0 AND 360 AND {speed} >= 0.5
GROUP BY ALL"""


INGEST_MAST_TEMPERATURE_SQL = _with(MAST_LOG_CTES) + "\nSELECT * FROM mast_temps"

INGEST_MAST_WIND_SQL = _with(MAST_LOG_CTES) + "\nSELECT * FROM mast_winds"

MAST_LOG_REJECTS_SQL = _with(MAST_LOG_CTES) + """
SELECT site, file_name, line_no, line,
       CASE WHEN blank THEN 'empty' WHEN ts IS NULL THEN 'bad_time'
            WHEN wind_shape AND nt < 6 THEN 'short_payload' ELSE 'bad_value' END AS reason
FROM mast_kind WHERE kind IS NULL"""

INGEST_MAST_WIND_FEED_SQL = _with(FEED_CTES) + "\nSELECT site, file_name, line_no, ts, speed_ms, dir_deg, level FROM feed"

INGEST_STATION_OBS_SQL = _with(STATION_CTES) + "\nSELECT * FROM obs"

INGEST_STATION_WIND_SQL = _with(STATION_CTES) + "\nSELECT * FROM sw"

STATION_OBS_UPSERT_SQL = _with(STATION_CTES) + """
SELECT station_id, ts, dir_deg, speed_ms, temp_2m_c, temp_10m_c, file_name FROM obs_latest"""

MAST_TEMPERATURE_10MIN_SQL = _with(MAST_LOG_CTES, READINGS_CTES) + f"""
SELECT site, height_m, {_bucket10()} AS ts, avg(temp_c) AS temp_c, count(*) AS n FROM temp_readings GROUP BY ALL"""

MAST_HOURLY_MEANS_SQL = _with(MAST_LOG_CTES, READINGS_CTES) + """
SELECT site, height_m, date_trunc('hour', ts) AS ts, avg(temp_c) AS temp_c, avg(speed_ms) AS speed_ms,
       avg(u_ms) AS u_ms, avg(v_ms) AS v_ms
FROM (
  SELECT site, height_m, ts, temp_c, NULL::DOUBLE AS speed_ms, NULL::DOUBLE AS u_ms, NULL::DOUBLE AS v_ms FROM temp_readings
  UNION ALL SELECT site, height_m, ts, NULL, speed_ms, u_ms, v_ms FROM wind_readings
) GROUP BY ALL"""

CIRCULAR_MEAN_10MIN_SQL = _with(FEED_CTES) + "\nSELECT site, height_m, ts, speed_ms, dir_deg, n FROM feed_dirs"

MAST_ROSE_10MIN_SQL = _with(FEED_CTES) + _rose(
    "(SELECT site, height_m, ts, round(speed_ms, 9) AS speed_ms, dir_deg FROM feed_dirs)", "site, height_m"
)

MAST_ROSE_HOURLY_SQL = _with(FEED_CTES) + _rose(
    "(SELECT site, height_m, ts, round(speed_ms, 9) AS speed_ms, dir_deg FROM feed_dirs WHERE minute(ts) = 0)",
    "site, height_m",
)

STATION_ROSE_HOURLY_SQL = _with(STATION_CTES) + _rose("(SELECT * FROM obs_complete WHERE speed_ms > 0.5)", "site")

STATION_ROSE_10MIN_SQL = _with(STATION_CTES) + _rose(
    """(SELECT DISTINCT s.site, w.station_id, w.ts, w.dir_deg, w.speed_ms FROM sw w JOIN station_site s USING (station_id)
        WHERE w.dir_deg IS NOT NULL AND w.speed_ms > 0.5)""",
    "site",
)

NEAREST_CELL_SQL = _with(MODEL_CTES) + "\nSELECT site, j, i, dist_km FROM nearest"

SITE_STENCIL_CELLS_SQL = _with(MODEL_CTES) + "\nSELECT site, gridbox, box_order, j, i FROM stencil"

SITE_TEMPERATURE_SQL = _with(MODEL_CTES) + "\nSELECT site, ts, gridbox, height_m, temp_c FROM model_temp"

SITE_WIND_SQL = _with(MODEL_CTES) + "\nSELECT site, ts, gridbox, height_m, speed_ms, dir_deg FROM model_wind"

MODEL_ROSE_SQL = _with(MODEL_CTES) + _rose("(SELECT * FROM model_wind WHERE speed_ms > 0.5)", "site, gridbox, height_m")

GRID_SURFACE_WIND_SQL = f"""
WITH g AS (SELECT ts, j, i, alpha_rad AS a, u10_ms AS u, v10_ms AS v FROM ({GREATEST_COPY_SQL})),
e AS (SELECT ts, j, i, u * cos(a) + v * sin(a) AS ue, v * cos(a) - u * sin(a) AS ve FROM g)
SELECT ts, j, i, sqrt(ue * ue + ve * ve) AS speed_ms, degrees(atan2(ue, ve)) + 180 AS dir_deg FROM e"""

DOMAIN_ROSE_10M_SQL = (
    "WITH w AS (" + GRID_SURFACE_WIND_SQL.strip() + ")" + _rose("(SELECT * FROM w WHERE speed_ms > 0.5)", "j, i")
)

GRID_LEVEL_TEMPERATURE_SQL = f"""
WITH g AS ({GREATEST_COPY_SQL})
SELECT ts, j, i, k AS level,
       ((ph_pert[k] + ph_base[k]) + (ph_pert[k + 1] + ph_base[k + 1])) / (2 * 9.81) - terrain_m AS height_m,
       (theta_pert_k[k] + 300.0) * pow((p_pert_pa[k] + p_base_pa[k]) / 100000.0, 2.0 / 7.0) - 273.15 AS temp_c
FROM (SELECT *, unnest(range(1, len(theta_pert_k) + 1)) AS k FROM g)"""

MODEL_TIME_COVERAGE_SQL = """
WITH per AS (SELECT ts, count(*) AS n_rows, count(DISTINCT (j, i)) AS n_cells FROM model_grid GROUP BY ts),
hours AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM model_grid)
SELECT h.ts, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_cells, 0) AS n_cells,
       CASE WHEN coalesce(p.n_rows, 0) = 0 THEN 'missing' WHEN p.n_rows > p.n_cells THEN 'repeated' ELSE 'ok' END AS status
FROM hours h LEFT JOIN per p USING (ts)"""

_ALL = (MAST_LOG_CTES, READINGS_CTES, STATION_CTES, MODEL_CTES, PAIR_CTES)

VERIFY_MAST_TEMPERATURE_SQL = _with(*_ALL) + "\nSELECT * FROM pairs_mast_temp"

VERIFY_MAST_WIND_SQL = _with(*_ALL) + "\nSELECT * FROM pairs_mast_wind"

VERIFY_STATION_TEMPERATURE_SQL = _with(*_ALL) + "\nSELECT * FROM pairs_station_temp"

VERIFY_STATION_WIND_SQL = _with(*_ALL) + "\nSELECT * FROM pairs_station_wind"

AGREEMENT_STATS_SQL = _with(*_ALL) + """
SELECT site, product, gridbox, height_m, count(*) AS n, avg(model - obs) AS bias, avg(abs(model - obs)) AS mae,
       sqrt(avg((model - obs) * (model - obs))) AS rmse,
       CASE WHEN stddev_pop(model) > 0 AND stddev_pop(obs) > 0
            THEN covar_pop(model, obs) / (stddev_pop(model) * stddev_pop(obs)) END AS corr
FROM all_pairs GROUP BY ALL"""

DIURNAL_BIAS_SQL = _with(*_ALL) + """
SELECT site, product, height_m, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n, avg(model - obs) AS bias,
       sqrt(avg((model - obs) * (model - obs))) AS rmse
FROM all_pairs WHERE gridbox = site GROUP BY ALL"""

CALM_FREQUENCY_SQL = _with(*_ALL) + """
SELECT site, height_m, count(*) AS n, avg(CASE WHEN obs <= 0.5 THEN 1.0 ELSE 0.0 END) AS obs_calm_share,
       avg(CASE WHEN model <= 0.5 THEN 1.0 ELSE 0.0 END) AS model_calm_share
FROM all_pairs WHERE gridbox = site AND product = 'wind_speed' GROUP BY ALL"""

DAILY_SUMMARY_SQL = _with(*_ALL) + """
SELECT site, CAST(ts AS DATE) AS day, count(*) AS n, min(obs) AS obs_min, max(obs) AS obs_max, avg(obs) AS obs_mean,
       min(model) AS model_min, max(model) AS model_max, avg(model) AS model_mean
FROM all_pairs WHERE gridbox = site AND product = 'temp' AND height_m = 2 GROUP BY ALL"""

def _stability_ctes(unsigned: bool = False) -> str:
    u = "abs(u_ms)" if unsigned else "u_ms"
    v = "abs(v_ms)" if unsigned else "v_ms"
    return rf"""
stab_t AS (
  SELECT site, date_trunc('hour', ts) AS ts,
         avg(CASE WHEN height_m = 10 THEN raw_c END) AS t_10, avg(CASE WHEN height_m = 30 THEN raw_c END) AS t_30
  FROM temp_readings WHERE height_m IN (10, 30) GROUP BY ALL
),
stab_w AS (
  SELECT site, date_trunc('hour', ts) AS ts,
         avg(CASE WHEN height_m = 10 THEN speed_ms END) AS s_10, avg(CASE WHEN height_m = 30 THEN speed_ms END) AS s_30,
         avg(CASE WHEN height_m = 10 THEN {u} END) AS u_10, avg(CASE WHEN height_m = 30 THEN {u} END) AS u_30,
         avg(CASE WHEN height_m = 10 THEN {v} END) AS v_10, avg(CASE WHEN height_m = 30 THEN {v} END) AS v_30
  FROM wind_readings WHERE height_m IN (10, 30) GROUP BY ALL
),
stab_span AS (SELECT site, min(ts) AS t0, max(ts) AS t1 FROM stab_w WHERE s_10 IS NOT NULL GROUP BY site),
stab_hours AS (SELECT site, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM stab_span),
stab AS (
  SELECT h.site, h.ts, t.t_10, t.t_30, w.s_10, w.s_30, w.u_10, w.u_30, w.v_10, w.v_30,
         (t.t_10 + 273.15) * pow(101300.0 / (101300.0 * exp(-10.0 / 8000.0)), 287.0 / 1004.0) AS th10,
         (t.t_30 + 273.15) * pow(101300.0 / (101300.0 * exp(-30.0 / 8000.0)), 287.0 / 1004.0) AS th30
  FROM stab_hours h LEFT JOIN stab_t t USING (site, ts) LEFT JOIN stab_w w USING (site, ts)
),
stab_ri AS (
  SELECT site, ts,
    CASE WHEN th10 * (s_30 - s_10) * (s_30 - s_10) <> 0
         THEN 9.81 * (th30 - th10) * 20.0 / (th10 * ((s_30 - s_10) * (s_30 - s_10))) END AS ri_speed,
    CASE WHEN th10 * ((u_30 - u_10) * (u_30 - u_10) + (v_30 - v_10) * (v_30 - v_10)) <> 0
         THEN 9.81 * (th30 - th10) * 20.0 / (th10 * ((u_30 - u_10) * (u_30 - u_10) + (v_30 - v_10) * (v_30 - v_10))) END AS ri_vector
  FROM stab
)"""


_STABILITY_CTES = _stability_ctes()

RICHARDSON_SERIES_SQL = _with(MAST_LOG_CTES, READINGS_CTES, _STABILITY_CTES) + "\nSELECT site, ts, ri_speed, ri_vector FROM stab_ri"

RICHARDSON_SERIES_UNSIGNED_SQL = (
    _with(MAST_LOG_CTES, READINGS_CTES, _stability_ctes(unsigned=True)) + "\nSELECT site, ts, ri_speed, ri_vector FROM stab_ri"
)

THETA_WIND_SERIES_SQL = _with(MAST_LOG_CTES, READINGS_CTES, _STABILITY_CTES) + """
SELECT site, ts, th10 AS theta_10_k, th30 AS theta_30_k, u_10 AS u_10_ms, v_10 AS v_10_ms FROM stab"""

QC_SUMMARY_SQL = _with(MAST_LOG_CTES) + """,
recs AS (
  SELECT site, sensor_id, 'temp' AS kind, count(*) AS c, temp_c > -17 AND temp_c < 40 AS ok
  FROM mast_temps GROUP BY site, ts, sensor_id, temp_c
  UNION ALL
  SELECT site, sensor_id, 'wind', count(*), coalesce(speed_ms < 15, false)
  FROM mast_winds GROUP BY site, ts, sensor_id, speed_ms, dir_deg, temp_c, u_ms, v_ms, aux
),
known AS (SELECT DISTINCT site, sensor_id, kind, true AS k FROM sensors),
outcomes AS (
  SELECT r.site, r.sensor_id,
         CASE WHEN kn.k IS NULL THEN 'unknown_sensor' WHEN NOT r.ok THEN
              CASE WHEN r.kind = 'temp' THEN 'temp_range' ELSE 'speed_cap' END ELSE 'kept' END AS outcome, 1 AS n
  FROM recs r LEFT JOIN known kn USING (site, sensor_id, kind)
  UNION ALL SELECT site, sensor_id, 'repeated', c - 1 FROM recs
)
SELECT site, sensor_id, outcome, CAST(sum(n) AS BIGINT) AS n FROM outcomes GROUP BY ALL HAVING sum(n) >= 1"""

SENSOR_GAPS_SQL = _with(MAST_LOG_CTES) + """,
known_times AS (
  SELECT DISTINCT r.site, r.sensor_id, r.ts FROM (
    SELECT site, sensor_id, ts, 'temp' AS kind FROM mast_temps UNION ALL SELECT site, sensor_id, ts, 'wind' FROM mast_winds
  ) r JOIN (SELECT DISTINCT site, sensor_id, kind FROM sensors) s USING (site, sensor_id, kind)
),
steps AS (
  SELECT site, sensor_id, lag(ts) OVER (PARTITION BY site, sensor_id ORDER BY ts) AS gap_start, ts AS gap_end FROM known_times
)
SELECT site, sensor_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 60e6 AS minutes
FROM steps WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) / 60e6 > 30"""

HOURLY_CTES = r"""
hourly AS (
  SELECT site, height_m, date_trunc('hour', ts) AS ts, avg(temp_c) AS temp_c, avg(speed_ms) AS speed_ms,
         avg(u_ms) AS u_ms, avg(v_ms) AS v_ms
  FROM (
    SELECT site, height_m, ts, temp_c, NULL::DOUBLE AS speed_ms, NULL::DOUBLE AS u_ms, NULL::DOUBLE AS v_ms FROM temp_readings
    UNION ALL SELECT site, height_m, ts, NULL, speed_ms, u_ms, v_ms FROM wind_readings
  ) GROUP BY ALL
),
wide AS (
  SELECT site, ts,
    max(CASE WHEN height_m = 10 THEN temp_c END) AS t_10, max(CASE WHEN height_m = 30 THEN temp_c END) AS t_30,
    max(CASE WHEN height_m = 10 THEN speed_ms END) AS s_10, max(CASE WHEN height_m = 30 THEN speed_ms END) AS s_30,
    max(CASE WHEN height_m = 10 THEN u_ms END) AS u_10, max(CASE WHEN height_m = 30 THEN u_ms END) AS u_30,
    max(CASE WHEN height_m = 10 THEN v_ms END) AS v_10, max(CASE WHEN height_m = 30 THEN v_ms END) AS v_30
  FROM hourly WHERE height_m IN (10, 30) GROUP BY site, ts
)"""

WIND_PROFILE_PIVOT_SQL = _with(MAST_LOG_CTES, READINGS_CTES, HOURLY_CTES) + """
SELECT * FROM wide WHERE coalesce(t_10, t_30, s_10, s_30, u_10, u_30, v_10, v_30) IS NOT NULL"""

WIND_SHEAR_EXPONENT_SQL = _with(MAST_LOG_CTES, READINGS_CTES, HOURLY_CTES) + """
SELECT site, ts, ln(s_30 / s_10) / ln(3.0) AS alpha FROM wide WHERE s_10 > 0 AND s_30 > 0"""

DENSE_HOURLY_SERIES_SQL = _with(MAST_LOG_CTES, READINGS_CTES, HOURLY_CTES) + """,
t AS (SELECT site, height_m, ts, temp_c FROM hourly WHERE temp_c IS NOT NULL),
span AS (SELECT site, height_m, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM t GROUP BY site, height_m)
SELECT s.site, s.height_m, s.ts, t.temp_c FROM span s LEFT JOIN t USING (site, height_m, ts)"""

STATION_TEMPERATURE_LONG_SQL = _with(STATION_CTES) + """,
lat AS (SELECT s.site, l.* FROM obs_latest l JOIN station_site s USING (station_id)),
long AS (
  SELECT site, 2.0 AS height_m, ts, temp_2m_c AS temp_c FROM lat UNION ALL SELECT site, 10.0, ts, temp_10m_c FROM lat
)
SELECT l.site, l.height_m, l.ts, l.temp_c FROM long l
JOIN (SELECT DISTINCT site, height_m FROM sensors WHERE kind = 'temp') h USING (site, height_m)
WHERE l.temp_c IS NOT NULL"""

NEIGHBOUR_SPREAD_SQL = _with(MODEL_CTES) + """
SELECT site, ts, height_m, count(*) AS n_boxes, max(temp_c) - min(temp_c) AS spread_c
FROM model_temp WHERE temp_c IS NOT NULL GROUP BY ALL"""

INVERSION_FREQUENCY_SQL = _with(MAST_LOG_CTES, READINGS_CTES, MODEL_CTES, HOURLY_CTES) + """,
o AS (SELECT site, ts, max(CASE WHEN height_m = 2 THEN temp_c END) AS o2, max(CASE WHEN height_m = 30 THEN temp_c END) AS o30
      FROM hourly WHERE height_m IN (2, 30) GROUP BY site, ts),
m AS (SELECT site, ts, max(CASE WHEN height_m = 2 THEN temp_c END) AS m2, max(CASE WHEN height_m = 30 THEN temp_c END) AS m30
      FROM model_temp WHERE gridbox = site AND height_m IN (2, 30) GROUP BY site, ts)
SELECT site, CAST(ts AS DATE) AS day, count(*) AS n_hours,
       CAST(sum(CASE WHEN o30 > o2 THEN 1 ELSE 0 END) AS BIGINT) AS obs_inversions,
       CAST(sum(CASE WHEN m30 > m2 THEN 1 ELSE 0 END) AS BIGINT) AS model_inversions
FROM o JOIN m USING (site, ts)
WHERE o2 IS NOT NULL AND o30 IS NOT NULL AND m2 IS NOT NULL AND m30 IS NOT NULL GROUP BY ALL"""

LAPSE_RATE_COMPARISON_SQL = _with(MAST_LOG_CTES, READINGS_CTES, MODEL_CTES, HOURLY_CTES) + """,
hs AS (SELECT DISTINCT s.site, s.height_m FROM sensors s JOIN sites t ON s.site = t.site AND t.kind = 'mast' WHERE s.kind = 'temp'),
layers AS (SELECT site, height_m AS lower_m, lead(height_m) OVER (PARTITION BY site ORDER BY height_m) AS upper_m FROM hs),
both_ AS (
  SELECT o.site, o.height_m, o.ts, o.temp_c AS o, m.temp_c AS m FROM hourly o
  JOIN model_temp m ON m.site = o.site AND m.gridbox = m.site AND m.height_m = o.height_m AND m.ts = o.ts
  WHERE o.temp_c IS NOT NULL AND m.temp_c IS NOT NULL
),
g AS (
  SELECT l.site, l.lower_m, l.upper_m, (b.o - a.o) / (l.upper_m - l.lower_m) AS og, (b.m - a.m) / (l.upper_m - l.lower_m) AS mg
  FROM layers l JOIN both_ a ON a.site = l.site AND a.height_m = l.lower_m
  JOIN both_ b ON b.site = l.site AND b.height_m = l.upper_m AND b.ts = a.ts
  WHERE l.upper_m IS NOT NULL
)
SELECT site, lower_m, upper_m, count(*) AS n, avg(og) AS obs_gradient, avg(mg) AS model_gradient,
       avg(mg) - avg(og) AS bias
FROM g GROUP BY ALL"""

BEST_GRIDBOX_SQL = _with(*_ALL) + """,
st AS (
  SELECT site, product, gridbox, height_m, sqrt(avg((model - obs) * (model - obs))) AS rmse FROM all_pairs GROUP BY ALL
),
ranked AS (
  SELECT st.*, o.box_order FROM st LEFT JOIN (SELECT DISTINCT site, gridbox, box_order FROM offsets) o USING (site, gridbox)
),
best AS (
  SELECT * FROM ranked WHERE rmse IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, product, height_m ORDER BY rmse, box_order NULLS LAST, gridbox) = 1
)
SELECT b.site, b.product, b.height_m, b.gridbox AS best_gridbox, b.rmse AS best_rmse, c.rmse AS centre_rmse,
       greatest(c.rmse - b.rmse, 0.0) AS gain
FROM best b LEFT JOIN st c ON c.site = b.site AND c.product = b.product AND c.height_m = b.height_m AND c.gridbox = c.site"""

SENSOR_COMPLETENESS_SQL = _with(MAST_LOG_CTES) + f""",
known AS (
  SELECT r.site, r.sensor_id, r.ts FROM (
    SELECT site, sensor_id, ts, 'temp' AS kind FROM mast_temps UNION ALL SELECT site, sensor_id, ts, 'wind' FROM mast_winds
  ) r JOIN (SELECT DISTINCT site, sensor_id, kind FROM sensors) s USING (site, sensor_id, kind)
),
filled AS (SELECT site, sensor_id, CAST(ts AS DATE) AS day, count(DISTINCT {_bucket10()}) AS n FROM known GROUP BY ALL),
days AS (
  SELECT site, unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS d FROM known GROUP BY site
),
grid AS (
  SELECT d.site, s.sensor_id, CAST(d.d AS DATE) AS day FROM days d
  JOIN (SELECT DISTINCT site, sensor_id FROM sensors WHERE kind IN ('temp', 'wind')) s USING (site)
)
SELECT g.site, g.sensor_id, g.day, CAST(coalesce(f.n, 0) AS BIGINT) AS n_buckets, coalesce(f.n, 0) / 144.0 AS share
FROM grid g LEFT JOIN filled f USING (site, sensor_id, day)"""

DUPLICATE_RECORDS_REPORT_SQL = _with(MAST_LOG_CTES, FEED_CTES, STATION_CTES) + """,
recs AS (
  SELECT 'mast_temperature' AS feed, [CAST(site AS VARCHAR), CAST(ts AS VARCHAR), sensor_id] AS k,
         [CAST(temp_c AS VARCHAR)] AS v FROM mast_temps
  UNION ALL SELECT 'mast_wind', [site, CAST(ts AS VARCHAR), sensor_id],
         [CAST(speed_ms AS VARCHAR), CAST(dir_deg AS VARCHAR), CAST(temp_c AS VARCHAR), CAST(u_ms AS VARCHAR), CAST(v_ms AS VARCHAR), aux] FROM mast_winds
  UNION ALL SELECT 'mast_wind_feed', [site, CAST(ts AS VARCHAR), CAST(level AS VARCHAR)],
         [CAST(speed_ms AS VARCHAR), CAST(dir_deg AS VARCHAR)] FROM feed
  UNION ALL SELECT 'station_obs', [station_id, CAST(ts AS VARCHAR)],
         [CAST(dir_deg AS VARCHAR), CAST(speed_ms AS VARCHAR), CAST(temp_2m_c AS VARCHAR), CAST(temp_10m_c AS VARCHAR)] FROM obs
  UNION ALL SELECT 'station_wind', [station_id, CAST(ts AS VARCHAR)], [CAST(dir_deg AS VARCHAR), CAST(speed_ms AS VARCHAR)] FROM sw
),
per_key AS (SELECT feed, k, count(*) AS c, count(DISTINCT v) AS r FROM recs GROUP BY feed, k)
SELECT feed, CAST(sum(c) AS BIGINT) AS n_records, CAST(sum(r) AS BIGINT) AS n_distinct, count(*) AS n_keys,
       count(*) FILTER (WHERE r > 1) AS n_conflicting
FROM per_key GROUP BY feed"""

MAST_LOG_INCREMENTAL_LOAD_SQL = _with(MAST_LOG_CTES) + """
SELECT site, file_name, line_no, 'temp' AS kind, ts, sensor_id, temp_c, NULL::DOUBLE AS speed_ms, NULL::DOUBLE AS dir_deg,
       NULL::DOUBLE AS u_ms, NULL::DOUBLE AS v_ms FROM mast_temps
UNION ALL
SELECT site, file_name, line_no, 'wind', ts, sensor_id, temp_c, speed_ms, dir_deg, u_ms, v_ms FROM mast_winds"""

RESULTS_BY_GROUP_SQL = _with(*_ALL) + """
SELECT site, CASE WHEN product = 'temp' THEN 'temp' ELSE 'wind' END AS product, gridbox, height_m,
       upper(substring(site, 1, 1)) || substring(site, 2) || '_' || CASE WHEN product = 'temp' THEN 'temp' ELSE 'wind' END
         || '_' || gridbox || CAST(height_m AS VARCHAR) AS label,
       count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM all_pairs GROUP BY ALL"""

MOS_SQL_TEMPLATE = """,
p AS (SELECT site, height_m, ts, obs, model FROM all_pairs WHERE gridbox = site AND product = '{product}'),
span AS (SELECT site, height_m, min(ts) AS t0, max(ts) AS t1 FROM p GROUP BY ALL),
tagged AS (
  SELECT p.*, epoch_us(p.ts - s.t0) * 2 < epoch_us(s.t1 - s.t0) AS train FROM p JOIN span s USING (site, height_m)
),
fit AS (
  SELECT site, height_m, count(*) AS n_train,
         CASE WHEN count(*) >= 3 AND var_pop(model) > 0 THEN covar_pop(model, obs) / var_pop(model) END AS b,
         avg(model) AS mx, avg(obs) AS my
  FROM tagged WHERE train GROUP BY ALL
),
test AS (
  SELECT t.site, t.height_m, count(*) AS n_test, sqrt(avg((t.model - t.obs) * (t.model - t.obs))) AS raw_rmse,
         sqrt(avg(pow({corrected} - t.obs, 2))) AS corrected_rmse
  FROM tagged t LEFT JOIN fit f USING (site, height_m) WHERE NOT t.train GROUP BY ALL
)
SELECT s.site, s.height_m, CAST(coalesce(f.n_train, 0) AS BIGINT) AS n_train, CAST(coalesce(t.n_test, 0) AS BIGINT) AS n_test,
       CASE WHEN f.b IS NOT NULL THEN f.my - f.b * f.mx END AS a, f.b, t.raw_rmse, t.corrected_rmse
FROM span s LEFT JOIN fit f USING (site, height_m) LEFT JOIN test t USING (site, height_m)"""

MOS_TEMPERATURE_CORRECTION_SQL = _with(*_ALL) + MOS_SQL_TEMPLATE.format(
    product="temp", corrected="(f.my - f.b * f.mx) + f.b * t.model"
)

MOS_WIND_CORRECTION_SQL = _with(*_ALL) + MOS_SQL_TEMPLATE.format(
    product="wind_speed", corrected="CASE WHEN f.b IS NOT NULL THEN greatest((f.my - f.b * f.mx) + f.b * t.model, 0.0) END"
)

SENSOR_DRIFT_TREND_SQL = _with(*_ALL) + """,
d AS (
  SELECT site, height_m, CAST(ts AS DATE) AS day, avg(obs - model) AS r
  FROM all_pairs WHERE gridbox = site AND product = 'temp'
    AND (site, height_m, ts) IN (SELECT (site, height_m, ts) FROM pairs_mast_temp) GROUP BY ALL
),
x AS (SELECT *, CAST(day - min(day) OVER (PARTITION BY site, height_m) AS DOUBLE) AS x FROM d)
SELECT site, height_m, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, r) / var_pop(x) END AS slope_per_day,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(r) - covar_pop(x, r) / var_pop(x) * avg(x) ELSE avg(r) END AS intercept
FROM x GROUP BY ALL"""


_CIRC = "CASE WHEN sqrt(ms * ms + mc * mc) >= 1e-9 THEN ((round(degrees(atan2(ms, mc)), 9) % 360) + 360) % 360 END"

WIND_DIR_CTES = f"""
obs_dirs AS (
  SELECT site, height_m, ts, {_CIRC} AS dir_deg FROM (
    SELECT site, height_m, {_bucket10()} AS ts, avg(sin(radians(dir_deg))) AS ms, avg(cos(radians(dir_deg))) AS mc
    FROM wind_readings WHERE minute(ts) < 10 GROUP BY ALL
  )
)"""

DIRECTION_ERROR_SQL = _with(*_ALL, WIND_DIR_CTES) + """,
j AS (
  SELECT m.site, m.gridbox, m.height_m, m.ts, o.dir_deg AS obs_dir_deg, m.dir_deg AS model_dir_deg,
         (((m.dir_deg - o.dir_deg) % 360) + 360) % 360 AS w
  FROM model_wind m JOIN obs_dirs o USING (site, height_m, ts)
  WHERE o.dir_deg IS NOT NULL AND m.dir_deg IS NOT NULL
)
SELECT site, gridbox, height_m, ts, obs_dir_deg, model_dir_deg, CASE WHEN w > 180 THEN w - 360 ELSE w END AS diff_deg,
       abs(CASE WHEN w > 180 THEN w - 360 ELSE w END) AS abs_diff_deg
FROM j"""

BIAS_BY_WIND_SECTOR_SQL = _with(*_ALL, WIND_DIR_CTES) + f"""
SELECT p.site, p.height_m, {_sector('w.dir_deg')} AS sector, count(*) AS n, avg(p.model_temp_c - p.obs_temp_c) AS bias,
       sqrt(avg((p.model_temp_c - p.obs_temp_c) * (p.model_temp_c - p.obs_temp_c))) AS rmse
FROM pairs_mast_temp p JOIN obs_dirs w ON w.site = p.site AND w.ts = p.ts AND w.height_m = 10
WHERE p.gridbox = p.site AND w.dir_deg IS NOT NULL GROUP BY ALL"""

ERROR_BY_STABILITY_SQL = _with(*_ALL, _STABILITY_CTES) + """,
mp AS (
  SELECT site, 'temp' AS product, height_m, ts, obs_temp_c AS obs, model_temp_c AS model FROM pairs_mast_temp WHERE gridbox = site
  UNION ALL SELECT site, 'wind_speed', height_m, ts, obs_speed_ms, model_speed_ms FROM pairs_mast_wind WHERE gridbox = site
)
SELECT mp.site, mp.product, mp.height_m,
       CASE WHEN r.ri_vector IS NULL THEN 'unknown' WHEN r.ri_vector < 0 THEN 'unstable'
            WHEN r.ri_vector < 0.25 THEN 'neutral' ELSE 'stable' END AS stability,
       count(*) AS n, avg(mp.model - mp.obs) AS bias, sqrt(avg((mp.model - mp.obs) * (mp.model - mp.obs))) AS rmse
FROM mp LEFT JOIN stab_ri r USING (site, ts) GROUP BY ALL"""

ROSE_MODEL_VS_OBS_SQL = _with(FEED_CTES, STATION_CTES, MODEL_CTES) + f""",
mast_h AS ({_rose("(SELECT site, height_m, ts, round(speed_ms, 9) AS speed_ms, dir_deg FROM feed_dirs WHERE minute(ts) = 0)", "site, height_m")}),
station_h AS ({_rose("(SELECT * FROM obs_complete WHERE speed_ms > 0.5)", "site")}),
obs_counts AS (
  SELECT site, height_m, sector, n FROM mast_h
  UNION ALL SELECT s.site, h.height_m, s.sector, s.n FROM station_h s
  JOIN (SELECT DISTINCT site, height_m FROM sensors WHERE kind = 'wind') h USING (site)
),
model_counts AS ({_rose("(SELECT * FROM model_wind WHERE speed_ms > 0.5 AND gridbox = site)", "site, height_m")}),
o AS (SELECT site, height_m, sector, sum(n) / sum(sum(n)) OVER (PARTITION BY site, height_m) AS obs_share FROM obs_counts GROUP BY site, height_m, sector),
m AS (SELECT site, height_m, sector, sum(n) / sum(sum(n)) OVER (PARTITION BY site, height_m) AS model_share FROM model_counts GROUP BY site, height_m, sector),
g AS (SELECT DISTINCT site, height_m FROM o INTERSECT SELECT DISTINCT site, height_m FROM m),
sector_cells AS (SELECT site, height_m, CAST(unnest(range(0, 16)) AS INTEGER) AS sector FROM g)
SELECT c.site, c.height_m, c.sector, coalesce(o.obs_share, 0.0) AS obs_share, coalesce(m.model_share, 0.0) AS model_share,
       coalesce(m.model_share, 0.0) - coalesce(o.obs_share, 0.0) AS diff
FROM sector_cells c LEFT JOIN o USING (site, height_m, sector) LEFT JOIN m USING (site, height_m, sector)"""

GRID_FIELDS_AT_HEIGHTS_SQL = f"""
WITH g AS ({GREATEST_COPY_SQL}),
prof AS (
  SELECT g.ts, g.j, g.i,
    list_transform(range(1, len(g.theta_pert_k) + 1),
      lambda k: ((g.ph_pert[k] + g.ph_base[k]) + (g.ph_pert[k + 1] + g.ph_base[k + 1])) / (2 * 9.81) - g.terrain_m) AS z,
    list_transform(range(1, len(g.theta_pert_k) + 1),
      lambda k: (g.theta_pert_k[k] + 300.0) * pow((g.p_pert_pa[k] + g.p_base_pa[k]) / 100000.0, 2.0 / 7.0) - 273.15) AS t,
    list_transform(range(1, len(g.u_west) + 1),
      lambda k: ((g.u_west[k] + g.u_east[k]) / 2.0) * cos(g.alpha_rad) + ((g.v_south[k] + g.v_north[k]) / 2.0) * sin(g.alpha_rad)) AS ue,
    list_transform(range(1, len(g.u_west) + 1),
      lambda k: ((g.v_south[k] + g.v_north[k]) / 2.0) * cos(g.alpha_rad) - ((g.u_west[k] + g.u_east[k]) / 2.0) * sin(g.alpha_rad)) AS ve
  FROM g
),
h AS (SELECT p.*, unnest([10.0, 30.0, 50.0, 100.0]) AS height_m FROM prof p),
v AS (
  SELECT ts, j, i, height_m, {_interp('z', 't', 'height_m', 0.0065)} AS temp_c,
         {_interp('z', 'ue', 'height_m', 0.0)} AS ue, {_interp('z', 've', 'height_m', 0.0)} AS ve
  FROM h
)
SELECT ts, j, i, height_m, temp_c, sqrt(ue * ue + ve * ve) AS speed_ms, degrees(atan2(ue, ve)) + 180 AS dir_deg FROM v"""


_MODEL_SERIES_CTE = """
model_series AS (
  SELECT site, 'temp' AS product, height_m, ts, temp_c AS v FROM model_temp WHERE gridbox = site AND temp_c IS NOT NULL
  UNION ALL SELECT site, 'wind_speed', height_m, ts, speed_ms FROM model_wind WHERE gridbox = site AND speed_ms IS NOT NULL
)"""

MODEL_TIMING_ERROR_SQL = _with(*_ALL, _MODEL_SERIES_CTE) + """,
shifted AS (
  SELECT p.site, p.product, p.height_m, p.ts, h.h, m.v - p.obs AS d
  FROM all_pairs p, (SELECT unnest(range(-3, 4)) AS h) h, model_series m
  WHERE p.gridbox = p.site AND m.site = p.site AND m.product = p.product AND m.height_m = p.height_m
    AND m.ts = p.ts + to_hours(h.h)
  QUALIFY count(*) OVER (PARTITION BY p.site, p.product, p.height_m, p.ts) = 7
),
scores AS (SELECT site, product, height_m, h, count(*) AS n, sqrt(avg(d * d)) AS rmse FROM shifted GROUP BY ALL)
SELECT site, product, height_m, n, CAST(h AS INTEGER) AS shift_h, rmse AS best_rmse,
       (SELECT z.rmse FROM scores z WHERE z.h = 0 AND z.site = s.site AND z.product = s.product AND z.height_m = s.height_m) AS unshifted_rmse
FROM scores s QUALIFY row_number() OVER (PARTITION BY site, product, height_m ORDER BY round(rmse, 9), abs(h), h) = 1"""

_MODEL_RI_CTES = """
model_wide AS (
  SELECT site, ts, max(t) FILTER (height_m = 10) AS t1, max(t) FILTER (height_m = 30) AS t3,
         max(u) FILTER (height_m = 10) AS u1, max(u) FILTER (height_m = 30) AS u3,
         max(v) FILTER (height_m = 10) AS v1, max(v) FILTER (height_m = 30) AS v3
  FROM (
    SELECT site, ts, height_m, temp_c AS t, NULL::DOUBLE AS u, NULL::DOUBLE AS v FROM model_temp WHERE gridbox = site
    UNION ALL SELECT site, ts, height_m, NULL, -speed_ms * sin(radians(dir_deg)), -speed_ms * cos(radians(dir_deg))
    FROM model_wind WHERE gridbox = site
  ) GROUP BY ALL
),
model_theta AS (
  SELECT *, (t1 + 273.15) * exp(10.0 / 8000.0 * 287.0 / 1004.0) AS h1, (t3 + 273.15) * exp(30.0 / 8000.0 * 287.0 / 1004.0) AS h3,
         (u3 - u1) * (u3 - u1) + (v3 - v1) * (v3 - v1) AS shear
  FROM model_wide
),
model_ri AS (SELECT site, ts, 9.81 * (h3 - h1) * 20.0 / (h1 * shear) AS ri FROM model_theta WHERE shear <> 0)"""


def _class(ri: str) -> str:
    return f"CASE WHEN {ri} < 0 THEN 'unstable' WHEN {ri} < 0.25 THEN 'neutral' ELSE 'stable' END"


STABILITY_VERIFICATION_SQL = _with(MAST_LOG_CTES, READINGS_CTES, MODEL_CTES, _STABILITY_CTES, _MODEL_RI_CTES) + f"""
SELECT site, {_class('ri_vector')} AS obs_class, {_class('ri')} AS model_class, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY site, {_class('ri_vector')}) AS share
FROM stab_ri JOIN model_ri USING (site, ts) WHERE ri_vector IS NOT NULL AND ri IS NOT NULL
GROUP BY site, {_class('ri_vector')}, {_class('ri')}"""

STABLE_EPISODES_SQL = _with(MAST_LOG_CTES, READINGS_CTES, MODEL_CTES, _STABILITY_CTES, _MODEL_RI_CTES) + """,
hours AS (
  SELECT r.site, r.ts, s.s_10, m.ri, lag(r.ts) OVER (PARTITION BY r.site ORDER BY r.ts) AS before
  FROM stab_ri r JOIN stab s USING (site, ts) LEFT JOIN model_ri m USING (site, ts) WHERE r.ri_vector >= 0.25
),
runs AS (
  SELECT *, sum(CASE WHEN before = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY site ORDER BY ts) AS run FROM hours
)
SELECT site, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, avg(s_10) AS mean_speed_ms,
       count(*) FILTER (ri >= 0.25) AS model_hours
FROM runs GROUP BY site, run"""


def _km(a: str, b: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(pow(sin((radians({b}.lat) - radians({a}.lat)) / 2), 2) + cos(radians({a}.lat)) "
        f"* cos(radians({b}.lat)) * pow(sin((radians({b}.lon) - radians({a}.lon)) / 2), 2), 1.0)))"
    )


CORRECTED_TEMPERATURE_GRID_SQL = _with(*_ALL) + f""",
near AS (SELECT g.ts, g.j, g.i, {_km('s', 'g')} AS r, p.model - p.obs AS d
  FROM grid1 g JOIN all_pairs p ON p.ts = g.ts AND p.product = 'temp' AND p.gridbox = p.site AND p.height_m = 2 JOIN sites s ON s.site = p.site),
shift AS (SELECT ts, j, i, sum(d * (100 - r * r) / (100 + r * r)) / sum((100 - r * r) / (100 + r * r)) AS e, count(*) AS n
  FROM near WHERE r < 10 GROUP BY ALL)
SELECT g.ts, g.j, g.i, t2_k - 273.15 AS model_c, t2_k - 273.15 - coalesce(e, 0) AS corrected_c, coalesce(n, 0) AS n_sites
FROM grid1 g LEFT JOIN shift s ON s.ts = g.ts AND s.j = g.j AND s.i = g.i"""

GAP_FILLED_TEMPERATURE_SQL = _with(MAST_LOG_CTES, READINGS_CTES) + ",\n" + STATION_TEMPERATURE_LONG_SQL.replace(
    "WITH ", "", 1
).replace("\nSELECT l.site", ",\nstations AS (SELECT l.site", 1) + f"""),
vals AS (
  SELECT site, date_trunc('hour', ts) AS ts, avg(temp_c) AS t FROM temp_readings WHERE height_m = 2 GROUP BY ALL
  UNION ALL SELECT site, ts, temp_c FROM stations WHERE height_m = 2
),
fits AS (
  SELECT x.site, y.site AS donor, round(corr(x.t, y.t), 9) AS c, regr_slope(x.t, y.t) AS b, regr_intercept(x.t, y.t) AS a
  FROM vals x JOIN vals y ON x.ts = y.ts AND x.site <> y.site JOIN sites s ON s.site = x.site JOIN sites d ON d.site = y.site
  WHERE {_km('s', 'd')} <= 20 GROUP BY ALL HAVING count(*) >= 12 AND var_pop(x.t) > 0 AND var_pop(y.t) > 0
),
hours AS (SELECT site, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM vals GROUP BY site),
offers AS (
  SELECT h.site, h.ts, f.donor, f.a + f.b * v.t AS t FROM hours h ANTI JOIN vals o ON o.site = h.site AND o.ts = h.ts
  JOIN fits f ON f.site = h.site AND f.c > 0 JOIN vals v ON v.site = f.donor AND v.ts = h.ts
  QUALIFY row_number() OVER (PARTITION BY h.site, h.ts ORDER BY f.c DESC, f.donor) = 1
)
SELECT h.site, h.ts, coalesce(v.t, o.t) AS temp_c, o.donor
FROM hours h LEFT JOIN vals v ON v.site = h.site AND v.ts = h.ts LEFT JOIN offers o ON o.site = h.site AND o.ts = h.ts"""

FORECAST_RANGE_SQL = _with(*_ALL, _MODEL_SERIES_CTE) + """,
states AS (
  SELECT p.site, p.product, p.height_m, p.ts, p.obs, m.v, a.v AS v0, b.v AS v2
  FROM all_pairs p JOIN model_series m USING (site, product, height_m, ts)
  JOIN model_series a ON a.site = p.site AND a.product = p.product AND a.height_m = p.height_m AND a.ts = p.ts - INTERVAL 1 HOUR
  JOIN model_series b ON b.site = p.site AND b.product = p.product AND b.height_m = p.height_m AND b.ts = p.ts + INTERVAL 1 HOUR
  WHERE p.gridbox = p.site
),
analogs AS (
  SELECT q.site, q.product, q.height_m, q.ts, q.v, q.obs,
         CASE WHEN q.product = 'temp' THEN q.v + e.obs - e.v ELSE greatest(q.v + e.obs - e.v, 0) END AS x
  FROM states q JOIN states e ON e.site = q.site AND e.product = q.product AND e.height_m = q.height_m AND e.ts <= q.ts - INTERVAL 6 HOUR
  QUALIFY row_number() OVER (PARTITION BY q.site, q.product, q.height_m, q.ts ORDER BY
    round((q.v0 - e.v0) ** 2 + (q.v - e.v) ** 2 + (q.v2 - e.v2) ** 2, 9), e.ts DESC) <= 10
)
SELECT site, product, height_m, ts, v AS model_value, obs AS obs_value, median(x) AS corrected, min(x) AS low, max(x) AS high
FROM analogs GROUP BY ALL HAVING count(*) = 10"""

DAILY_VERIFICATION_UPDATE_SQL = _with(*_ALL) + """
SELECT site, product, gridbox, height_m, CAST(ts AS DATE) AS day, count(*) AS n, avg(model - obs) AS bias,
       avg(abs(model - obs)) AS mae, sqrt(avg((model - obs) * (model - obs))) AS rmse
FROM all_pairs GROUP BY ALL"""


# Query name -> reference SQL.
REFERENCE_SQL = {
    "ingest_mast_temperature": INGEST_MAST_TEMPERATURE_SQL,
    "ingest_mast_wind": INGEST_MAST_WIND_SQL,
    "mast_log_rejects": MAST_LOG_REJECTS_SQL,
    "ingest_mast_wind_feed": INGEST_MAST_WIND_FEED_SQL,
    "ingest_station_obs": INGEST_STATION_OBS_SQL,
    "ingest_station_wind": INGEST_STATION_WIND_SQL,
    "station_obs_upsert": STATION_OBS_UPSERT_SQL,
    "mast_temperature_10min": MAST_TEMPERATURE_10MIN_SQL,
    "mast_hourly_means": MAST_HOURLY_MEANS_SQL,
    "circular_mean_10min": CIRCULAR_MEAN_10MIN_SQL,
    "mast_rose_10min": MAST_ROSE_10MIN_SQL,
    "mast_rose_hourly": MAST_ROSE_HOURLY_SQL,
    "station_rose_hourly": STATION_ROSE_HOURLY_SQL,
    "station_rose_10min": STATION_ROSE_10MIN_SQL,
    "nearest_cell": NEAREST_CELL_SQL,
    "site_stencil_cells": SITE_STENCIL_CELLS_SQL,
    "site_temperature": SITE_TEMPERATURE_SQL,
    "site_wind": SITE_WIND_SQL,
    "model_temp_extract_roundtrip": SITE_TEMPERATURE_SQL,
    "model_wind_extract_roundtrip": SITE_WIND_SQL,
    "model_rose": MODEL_ROSE_SQL,
    "grid_surface_wind": GRID_SURFACE_WIND_SQL,
    "domain_rose_10m": DOMAIN_ROSE_10M_SQL,
    "grid_level_temperature": GRID_LEVEL_TEMPERATURE_SQL,
    "model_time_coverage": MODEL_TIME_COVERAGE_SQL,
    "verify_mast_temperature": VERIFY_MAST_TEMPERATURE_SQL,
    "verify_mast_wind": VERIFY_MAST_WIND_SQL,
    "verify_station_temperature": VERIFY_STATION_TEMPERATURE_SQL,
    "verify_station_wind": VERIFY_STATION_WIND_SQL,
    "agreement_stats": AGREEMENT_STATS_SQL,
    "diurnal_bias": DIURNAL_BIAS_SQL,
    "calm_frequency": CALM_FREQUENCY_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "richardson_series": RICHARDSON_SERIES_SQL,
    "theta_wind_series": THETA_WIND_SERIES_SQL,
    "qc_summary": QC_SUMMARY_SQL,
    "sensor_gaps": SENSOR_GAPS_SQL,
    "richardson_series_unsigned": RICHARDSON_SERIES_UNSIGNED_SQL,
    "wind_profile_pivot": WIND_PROFILE_PIVOT_SQL,
    "wind_shear_exponent": WIND_SHEAR_EXPONENT_SQL,
    "dense_hourly_series": DENSE_HOURLY_SERIES_SQL,
    "station_temperature_long": STATION_TEMPERATURE_LONG_SQL,
    "neighbour_spread": NEIGHBOUR_SPREAD_SQL,
    "inversion_frequency": INVERSION_FREQUENCY_SQL,
    "lapse_rate_comparison": LAPSE_RATE_COMPARISON_SQL,
    "best_gridbox": BEST_GRIDBOX_SQL,
    "sensor_completeness": SENSOR_COMPLETENESS_SQL,
    "duplicate_records_report": DUPLICATE_RECORDS_REPORT_SQL,
    "mast_log_incremental_load": MAST_LOG_INCREMENTAL_LOAD_SQL,
    "results_by_group": RESULTS_BY_GROUP_SQL,
    "mos_temperature_correction": MOS_TEMPERATURE_CORRECTION_SQL,
    "mos_wind_correction": MOS_WIND_CORRECTION_SQL,
    "sensor_drift_trend": SENSOR_DRIFT_TREND_SQL,
    "verification_run": AGREEMENT_STATS_SQL,
    "stream_mast_temperature_10min": MAST_TEMPERATURE_10MIN_SQL,
    "stream_verification_pairs": VERIFY_MAST_TEMPERATURE_SQL,
    "stream_station_wind_rose": STATION_ROSE_10MIN_SQL,
    "direction_error": DIRECTION_ERROR_SQL,
    "bias_by_wind_sector": BIAS_BY_WIND_SECTOR_SQL,
    "error_by_stability": ERROR_BY_STABILITY_SQL,
    "rose_model_vs_obs": ROSE_MODEL_VS_OBS_SQL,
    "grid_fields_at_heights": GRID_FIELDS_AT_HEIGHTS_SQL,
    "model_timing_error": MODEL_TIMING_ERROR_SQL,
    "stability_verification": STABILITY_VERIFICATION_SQL,
    "stable_episodes": STABLE_EPISODES_SQL,
    "corrected_temperature_grid": CORRECTED_TEMPERATURE_GRID_SQL,
    "gap_filled_temperature": GAP_FILLED_TEMPERATURE_SQL,
    "forecast_range": FORECAST_RANGE_SQL,
    "daily_verification_update": DAILY_VERIFICATION_UPDATE_SQL,
}
