"""Plain SQL statements of what the jobs compute, written for DuckDB over the landed tables.

Each constant is a complete query over views named like the landed tables. They state the
results in the most direct form (window functions, brute-force nearest search, the
self-join report) so that the tests can compare the distributed jobs with them.
"""

# Shared definitions: dimensions, bridges, first reading per station-hour and the facts.
BASE_CTES = r"""
WITH
station_dim AS (
  SELECT station_id AS weatherskey, name,
         geometry.coordinates[2] AS latitude, geometry.coordinates[1] AS longitude
  FROM weather_stations
),
stop_dim AS (
  SELECT stop_id,
         stop_name || nullif(regexp_extract(stop_id, '([\p{L}\p{N}_]+)$', 1), '') AS bkey,
         CASE WHEN regexp_matches(regexp_extract(stop_id, '([\p{L}\p{N}_]+)$', 1), '^[0-9]+$')
              THEN TRY_CAST(regexp_extract(stop_id, '([\p{L}\p{N}_]+)$', 1) AS INTEGER) END AS buss_stopp_id,
         stop_name AS buss_stopp_name, stop_lat AS latitude, stop_lon AS longitude
  FROM feed_stops
),
route_dim AS (
  SELECT CASE WHEN regexp_matches(regexp_extract(route_id, '([\p{L}\p{N}_]+)$', 1), '^[0-9]+$')
              THEN TRY_CAST(regexp_extract(route_id, '([\p{L}\p{N}_]+)$', 1) AS INTEGER) END AS routekey,
         route_id, route_long_name, route_short_name, CAST(route_type AS VARCHAR) AS type
  FROM feed_routes
),
calls AS (
  SELECT st.trip_id, st.stop_id, t.route_id, s.bkey,
         CASE WHEN regexp_matches(regexp_extract(t.route_id, '([\p{L}\p{N}_]+)$', 1), '^[0-9]+$')
              THEN TRY_CAST(regexp_extract(t.route_id, '([\p{L}\p{N}_]+)$', 1) AS INTEGER) END AS routekey
  FROM feed_stop_times st JOIN feed_trips t ON st.trip_id = t.trip_id JOIN stop_dim s ON st.stop_id = s.stop_id
),
route_stop AS (
  SELECT DISTINCT bkey, routekey FROM calls WHERE bkey IS NOT NULL AND routekey IS NOT NULL
),
candidates AS (
  SELECT weatherskey, latitude, longitude FROM station_dim
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
stop_pairs AS (
  SELECT s.stop_id, s.bkey, c.weatherskey AS sourceid,
         (s.latitude - c.latitude) * (s.latitude - c.latitude)
           + (s.longitude - c.longitude) * (s.longitude - c.longitude) AS distance
  FROM stop_dim s JOIN candidates c ON true
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
nearest AS (
  SELECT s.stop_id, s.bkey, p.sourceid, p.distance
  FROM stop_dim s LEFT JOIN (
    SELECT stop_id, sourceid, distance,
           row_number() OVER (PARTITION BY stop_id ORDER BY distance, sourceid) AS rn
    FROM stop_pairs) p ON s.stop_id = p.stop_id AND p.rn = 1
),
stop_station AS (
  SELECT DISTINCT bkey, sourceid FROM nearest WHERE bkey IS NOT NULL AND sourceid IS NOT NULL
),
flat AS (
  SELECT response_id, item_pos, sourceId, referenceTime,
         generate_subscripts(observations, 1) - 1 AS obs_pos, unnest(observations) AS o
  FROM obs_items
),
good AS (
  SELECT response_id, item_pos, obs_pos, sourceId AS full_source,
         split_part(sourceId, ':', 1) AS sourceid,
         TRY_CAST(replace(substr(referenceTime, 1, 10), '-', '') AS INTEGER) AS datek,
         TRY_CAST(substr(referenceTime, 12, 2) AS INTEGER) AS timek,
         o.value AS value, o.unit AS unit
  FROM flat
  WHERE o.elementId = 'air_temperature' AND o.qualityCode = 0 AND o.value IS NOT NULL AND NOT isnan(o.value)
),
ranked_good AS (
  SELECT *, row_number() OVER (PARTITION BY sourceid, datek, timek ORDER BY response_id, item_pos, obs_pos) AS rn
  FROM good WHERE datek >= 20250301 AND datek < 20250331
),
readings AS (
  SELECT sourceid, timek, datek, value, unit FROM ranked_good WHERE rn = 1
),
rejected AS (
  SELECT response_id FROM obs_responses WHERE status_code <> 200 OR error IS NOT NULL
),
accepted_readings AS (
  SELECT sourceid, timek, datek, value, unit FROM (
    SELECT *, row_number() OVER (PARTITION BY sourceid, datek, timek ORDER BY response_id, item_pos, obs_pos) AS rn
    FROM good WHERE datek >= 20250301 AND datek < 20250331
      AND response_id NOT IN (SELECT response_id FROM rejected)) WHERE rn = 1
),
staged AS (
  SELECT * FROM accepted_readings
  WHERE datek <= 20250330
    AND sourceid IN (SELECT station_id FROM report_stations WHERE enabled)
),
ranked_pairs AS (
  SELECT bkey, sourceid, row_number() OVER (ORDER BY bkey, sourceid) - 1 AS pair_rank FROM stop_station
),
facts AS (
  SELECT ((CAST(r.datek AS BIGINT) - 20000000) * 24 + r.timek) * 274877906944 + b.pair_rank AS skey,
         b.bkey, r.sourceid AS weatherskey, r.timek AS ktime, r.datek AS kdate, r.value AS temperatur
  FROM staged r JOIN ranked_pairs b ON r.sourceid = b.sourceid
)
"""

# Per route name: the report day's maximum joined back to every day's facts at that value.
ROUTE_MAX_TEMPERATURE_SQL = BASE_CTES + """,
star AS (
  SELECT bs.buss_stopp_name, r.route_long_name, f.temperatur, f.kdate
  FROM facts f JOIN stop_dim bs ON f.bkey = bs.bkey
  JOIN route_stop rb ON rb.bkey = f.bkey JOIN route_dim r ON r.routekey = rb.routekey
  WHERE r.route_long_name IS NOT NULL
),
mt AS (
  SELECT route_long_name, max(temperatur) AS max_temperatur FROM star WHERE kdate = 20250315
  GROUP BY route_long_name
)
SELECT mt.route_long_name, max(t.buss_stopp_name) AS stop_name, max(t.temperatur) AS max_temperature
FROM mt JOIN star t ON t.route_long_name = mt.route_long_name
WHERE mt.max_temperatur = t.temperatur
GROUP BY mt.route_long_name
"""

HOURLY_STATION_READINGS_SQL = BASE_CTES + "SELECT * FROM readings"

NEAREST_STATION_SQL = BASE_CTES + "SELECT stop_id, bkey, sourceid, distance FROM nearest"

STOP_STATION_BRIDGE_SQL = BASE_CTES + "SELECT bkey, sourceid FROM stop_station"

ROUTE_STOP_BRIDGE_SQL = BASE_CTES + "SELECT bkey, routekey FROM route_stop"

FACT_ROWS_SQL = BASE_CTES + "SELECT skey, bkey, weatherskey, ktime, kdate, temperatur FROM facts"

DAILY_FACT_LOAD_SQL = BASE_CTES + """
SELECT skey, bkey, weatherskey, ktime, kdate, temperatur FROM facts WHERE kdate = 20250315
"""

STATION_DIMENSION_SQL = BASE_CTES + "SELECT weatherskey, name, latitude, longitude FROM station_dim"

STATION_COUNTY_FILTER_SQL = BASE_CTES + """
SELECT s.weatherskey, s.name, s.latitude, s.longitude
FROM station_dim s JOIN weather_stations w ON s.weatherskey = w.station_id
WHERE lower(w.county) = lower('Storby')
"""

STOP_DIMENSION_SQL = BASE_CTES + "SELECT bkey, buss_stopp_id, buss_stopp_name, latitude, longitude FROM stop_dim"

ROUTE_DIMENSION_SQL = BASE_CTES + "SELECT routekey, route_long_name, route_short_name, type FROM route_dim"

ROUTE_CALL_COUNTS_SQL = BASE_CTES + """
SELECT routekey, bkey, count(*) AS calls, count(DISTINCT trip_id) AS trips
FROM calls WHERE bkey IS NOT NULL AND routekey IS NOT NULL GROUP BY routekey, bkey
"""

STOP_KEY_COLLISIONS_SQL = BASE_CTES + """
SELECT bkey, count(*) AS row_count, list_sort(list(stop_id)) AS stop_ids
FROM stop_dim WHERE bkey IS NOT NULL GROUP BY bkey HAVING count(*) >= 2
"""

ROUTE_KEY_COLLISIONS_SQL = BASE_CTES + """
SELECT routekey, count(*) AS row_count, list_sort(list(route_id)) AS route_ids
FROM route_dim WHERE routekey IS NOT NULL GROUP BY routekey HAVING count(*) >= 2
"""

ROUTE_NAMESAKES_SQL = """
SELECT route_long_name, count(*) AS route_count, list_sort(list(route_id)) AS route_ids
FROM feed_routes WHERE route_long_name IS NOT NULL GROUP BY route_long_name HAVING count(*) >= 2
"""

FEED_KEY_NOT_INTEGER_SQL = BASE_CTES + """
SELECT 'feed_stops' AS source_table, stop_id AS id,
       nullif(regexp_extract(stop_id, '([\\p{L}\\p{N}_]+)$', 1), '') AS stripped_id
FROM stop_dim WHERE buss_stopp_id IS NULL
UNION ALL
SELECT 'feed_routes', route_id, nullif(regexp_extract(route_id, '([\\p{L}\\p{N}_]+)$', 1), '')
FROM route_dim WHERE routekey IS NULL
"""

FEED_ORPHAN_REFERENCES_SQL = """
SELECT 'feed_stop_times.trip_id' AS reference, trip_id AS value, count(*) AS row_count
FROM feed_stop_times WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM feed_trips) GROUP BY trip_id
UNION ALL
SELECT 'feed_stop_times.stop_id', stop_id, count(*) FROM feed_stop_times
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM feed_stops) GROUP BY stop_id
UNION ALL
SELECT 'feed_trips.route_id', route_id, count(*) FROM feed_trips
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM feed_routes) GROUP BY route_id
UNION ALL
SELECT 'feed_stops.parent_station', parent_station, count(*) FROM feed_stops
WHERE parent_station IS NOT NULL AND parent_station NOT IN (SELECT stop_id FROM feed_stops) GROUP BY parent_station
"""

ALLOW_LISTED_READINGS_SQL = BASE_CTES + """
SELECT * FROM readings WHERE sourceid IN (SELECT station_id FROM report_stations WHERE enabled)
"""

REJECTED_RESPONSES_SQL = """
SELECT response_id, requested_sources, status_code, error.message AS message, error.reason AS reason
FROM obs_responses WHERE status_code <> 200 OR error IS NOT NULL
"""

OBSERVATION_FLATTEN_SQL = BASE_CTES + """
SELECT response_id, item_pos, obs_pos, sourceId, referenceTime, o.elementId AS elementId, o.value AS value,
       o.unit AS unit, o.level.value AS level_value, o.timeResolution AS timeResolution, o.qualityCode AS qualityCode
FROM flat
"""

STATION_DAILY_TEMPERATURE_SUMMARY_SQL = BASE_CTES + """
SELECT sourceid, datek, count(*) AS hours, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, min(timek) FILTER (WHERE value = mx) AS max_hour
FROM (SELECT *, max(value) OVER (PARTITION BY sourceid, datek) AS mx FROM readings)
GROUP BY sourceid, datek
"""

STATION_QUALITY_SUMMARY_SQL = BASE_CTES + """,
items AS (SELECT DISTINCT ON (response_id, item_pos) * FROM obs_items),
f AS (SELECT split_part(sourceId, ':', 1) AS station, unnest(observations) AS o FROM items)
SELECT station AS sourceid, o.elementId AS elementId, count(*) AS total,
       count(*) FILTER (WHERE o.qualityCode = 0) AS good,
       count(*) FILTER (WHERE o.qualityCode <> 0) AS flagged,
       count(*) FILTER (WHERE o.qualityCode IS NULL) AS unknown,
       count(*) FILTER (WHERE o.value IS NULL OR isnan(o.value)) AS no_value
FROM f GROUP BY station, o.elementId
"""

SENSOR_DISAGREEMENT_SQL = BASE_CTES + """,
in_period AS (SELECT * FROM good WHERE datek >= 20250301 AND datek < 20250331),
per_sensor AS (
  SELECT sourceid, datek, timek, full_source, value, response_id, item_pos, obs_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY sourceid, datek, timek, full_source
                                 ORDER BY response_id, item_pos, obs_pos) AS rn FROM in_period) WHERE rn = 1
)
SELECT sourceid, datek, timek, count(*) AS sensors, min(value) AS min_value, max(value) AS max_value,
       arg_min(full_source, (response_id, item_pos, obs_pos)) AS kept_sensor
FROM per_sensor GROUP BY sourceid, datek, timek HAVING count(*) >= 2
"""

REFETCH_CONFLICTS_SQL = BASE_CTES + """,
m AS (
  SELECT sourceId AS src, referenceTime AS rt, o.elementId AS el, o.level.value AS lv, o.value AS v,
         response_id, item_pos, obs_pos
  FROM flat WHERE o.value IS NOT NULL AND NOT isnan(o.value)
)
SELECT src AS sourceId, rt AS referenceTime, el AS elementId, lv AS level_value,
       count(DISTINCT response_id) AS response_count, count(DISTINCT v) AS value_count,
       arg_min(v, (response_id, item_pos, obs_pos)) AS first_value,
       arg_min(v, (-response_id, item_pos, obs_pos)) AS last_value
FROM m GROUP BY src, rt, el, lv
HAVING count(DISTINCT response_id) >= 2 AND count(DISTINCT v) >= 2
"""

LATE_READING_CORRECTIONS_SQL = BASE_CTES + """,
timed AS (
  SELECT g.*, (epoch_us(r.fetched_at) < (epoch(strptime(CAST(g.datek AS VARCHAR), '%Y%m%d')) + 86400 + 30 * 3600)
               * 1000000) AS on_time
  FROM good g JOIN obs_responses r ON g.response_id = r.response_id
  WHERE g.datek >= 20250301 AND g.datek < 20250331
),
full_first AS (
  SELECT sourceid, datek, timek, arg_min(value, (response_id, item_pos, obs_pos)) AS new_value
  FROM timed GROUP BY ALL
),
on_time_first AS (
  SELECT sourceid, datek, timek, arg_min(value, (response_id, item_pos, obs_pos)) AS old_value
  FROM timed WHERE on_time GROUP BY ALL
)
SELECT f.sourceid, f.datek, f.timek, o.old_value, f.new_value
FROM full_first f LEFT JOIN on_time_first o USING (sourceid, datek, timek)
WHERE o.old_value IS NULL OR o.old_value <> f.new_value
"""

STATION_LATEST_READING_SQL = BASE_CTES + """,
latest AS (
  SELECT sourceid, arg_max(datek, (datek, timek)) AS last_datek, arg_max(timek, (datek, timek)) AS last_timek,
         arg_max(value, (datek, timek)) AS last_value
  FROM readings GROUP BY sourceid
),
landed AS (
  SELECT split_part(i.sourceId, ':', 1) AS station, max(r.fetched_at) AS last_fetched_at
  FROM obs_items i JOIN obs_responses r ON i.response_id = r.response_id WHERE r.status_code = 200
  GROUP BY 1
)
SELECT l.sourceid, l.last_datek, l.last_timek, l.last_value, d.last_fetched_at
FROM latest l LEFT JOIN landed d ON l.sourceid = d.station
"""

STATION_HOUR_COVERAGE_SQL = BASE_CTES + """,
ids AS (SELECT DISTINCT station_id FROM report_stations WHERE enabled),
days AS (SELECT CAST(strftime(DATE '2025-03-01' + CAST(i AS INTEGER), '%Y%m%d') AS INTEGER) AS datek
         FROM range(30) t(i)),
grid AS (SELECT station_id, datek, h FROM ids, days, range(24) r(h))
SELECT g.station_id, g.datek, CAST(count(*) FILTER (WHERE r.timek IS NULL) AS INTEGER) AS missing_hours,
       coalesce(list_sort(list(CAST(g.h AS INTEGER)) FILTER (WHERE r.timek IS NULL)), []) AS missing
FROM grid g LEFT JOIN readings r ON r.sourceid = g.station_id AND r.datek = g.datek AND r.timek = g.h
GROUP BY g.station_id, g.datek
"""

K_NEAREST_STATIONS_SQL = BASE_CTES + """
SELECT stop_id, CAST(rn AS INTEGER) AS rank, sourceid, distance FROM (
  SELECT stop_id, sourceid, distance,
         row_number() OVER (PARTITION BY stop_id ORDER BY distance, sourceid) AS rn FROM stop_pairs)
WHERE rn <= 3
"""

NEAREST_REPORTING_STATION_SQL = BASE_CTES + """,
listed AS (
  SELECT * FROM candidates WHERE weatherskey IN (SELECT station_id FROM report_stations WHERE enabled)
),
lp AS (
  SELECT s.stop_id, c.weatherskey AS sourceid,
         (s.latitude - c.latitude) * (s.latitude - c.latitude)
           + (s.longitude - c.longitude) * (s.longitude - c.longitude) AS distance
  FROM stop_dim s JOIN listed c ON true WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT s.stop_id, s.bkey, p.sourceid, p.distance FROM stop_dim s LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY distance, sourceid) AS rn FROM lp
) p ON s.stop_id = p.stop_id AND p.rn = 1
"""

STOPS_WITHOUT_READINGS_SQL = BASE_CTES + """,
got AS (SELECT DISTINCT bkey, weatherskey FROM facts WHERE kdate = 20250315)
SELECT n.stop_id,
       CASE WHEN n.bkey IS NULL THEN 'no_key'
            WHEN n.sourceid IS NULL THEN 'no_station'
            WHEN n.sourceid NOT IN (SELECT station_id FROM report_stations WHERE enabled) THEN 'not_listed'
            ELSE 'no_reading' END AS reason
FROM nearest n
WHERE NOT EXISTS (SELECT 1 FROM got g WHERE g.bkey = n.bkey AND g.weatherskey = n.sourceid)
"""

ROUTE_STAR_CTES = BASE_CTES + """,
on_route AS (
  SELECT DISTINCT rb.bkey, r.route_long_name
  FROM route_stop rb JOIN route_dim r ON r.routekey = rb.routekey WHERE r.route_long_name IS NOT NULL
)
"""

ROUTE_MAX_TEMPERATURE_DAY_SCOPE_SQL = ROUTE_STAR_CTES + """,
day_rows AS (
  SELECT o.route_long_name, s.buss_stopp_name, f.temperatur
  FROM facts f JOIN on_route o ON f.bkey = o.bkey JOIN stop_dim s ON s.bkey = f.bkey WHERE f.kdate = 20250315
),
mx AS (SELECT route_long_name, max(temperatur) AS max_temperature FROM day_rows GROUP BY 1)
SELECT m.route_long_name, max(d.buss_stopp_name) AS stop_name, m.max_temperature
FROM mx m JOIN day_rows d ON d.route_long_name = m.route_long_name AND d.temperatur = m.max_temperature
GROUP BY m.route_long_name, m.max_temperature
"""

ROUTE_MAX_TEMPERATURE_ALL_DAYS_SQL = ROUTE_STAR_CTES + """,
day_max AS (
  SELECT o.route_long_name, f.kdate, max(f.temperatur) AS max_temperature
  FROM facts f JOIN on_route o ON f.bkey = o.bkey GROUP BY 1, 2
),
hist AS (
  SELECT o.route_long_name, s.buss_stopp_name, f.temperatur
  FROM facts f JOIN on_route o ON f.bkey = o.bkey JOIN stop_dim s ON s.bkey = f.bkey
)
SELECT m.route_long_name, m.kdate, max(h.buss_stopp_name) AS stop_name, m.max_temperature
FROM day_max m JOIN hist h ON h.route_long_name = m.route_long_name AND h.temperatur = m.max_temperature
GROUP BY m.route_long_name, m.kdate, m.max_temperature
"""

ROUTE_DAILY_MAX_SQL = ROUTE_STAR_CTES + """
SELECT o.route_long_name, f.kdate, max(f.temperatur) AS max_temperature, count(*) AS fact_count
FROM facts f JOIN on_route o ON f.bkey = o.bkey GROUP BY 1, 2
"""

ROUTE_TEMPERATURE_SPREAD_SQL = ROUTE_STAR_CTES + """,
stop_day AS (SELECT bkey, kdate, max(temperatur) AS t FROM facts GROUP BY bkey, kdate)
SELECT o.route_long_name, d.kdate, count(*) AS stops, min(d.t) AS coldest_stop_max,
       max(d.t) AS warmest_stop_max, max(d.t) - min(d.t) AS spread
FROM stop_day d JOIN on_route o ON d.bkey = o.bkey GROUP BY 1, 2
"""

STOP_DAILY_MAX_TEMPERATURE_SQL = BASE_CTES + """
SELECT bkey, kdate, max(temperatur) AS max_temperature,
       arg_min(ktime, (-temperatur, ktime)) AS first_hour
FROM facts GROUP BY bkey, kdate
"""

ROUTE_STOP_TEMPERATURES_SQL = BASE_CTES + """
SELECT r.route_long_name, s.buss_stopp_name, f.bkey, rb.routekey, f.ktime, f.temperatur
FROM facts f JOIN stop_dim s ON s.bkey = f.bkey JOIN route_stop rb ON rb.bkey = f.bkey
JOIN route_dim r ON r.routekey = rb.routekey
WHERE f.kdate = 20250315
"""

DAILY_LOAD_SUMMARY_SQL = BASE_CTES + """,
days AS (SELECT CAST(strftime(DATE '2025-03-01' + CAST(i AS INTEGER), '%Y%m%d') AS INTEGER) AS datek
         FROM range(30) t(i)),
rd AS (SELECT datek, count(*) AS readings, count(DISTINCT sourceid) AS stations FROM readings
       WHERE sourceid IN (SELECT station_id FROM report_stations WHERE enabled) GROUP BY datek),
fc AS (SELECT kdate AS datek, count(*) AS facts, count(DISTINCT bkey) AS stops FROM facts GROUP BY 1),
rj AS (SELECT TRY_CAST(replace(substr(r.referencetime, 1, 10), '-', '') AS INTEGER) AS datek, count(*) AS rejected
       FROM obs_responses r WHERE r.status_code <> 200 OR r.error IS NOT NULL GROUP BY 1)
SELECT d.datek, coalesce(readings, 0) AS readings, coalesce(stations, 0) AS stations,
       coalesce(facts, 0) AS facts, coalesce(stops, 0) AS stops, coalesce(rejected, 0) AS rejected
FROM days d LEFT JOIN rd USING (datek) LEFT JOIN fc USING (datek) LEFT JOIN rj USING (datek)
"""

NEAREST_STATION_GEODESIC_SQL = BASE_CTES + """,
gp AS (
  SELECT s.stop_id, c.weatherskey AS sourceid,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(c.latitude) - radians(s.latitude)) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(c.latitude))
             * pow(sin((radians(c.longitude) - radians(s.longitude)) / 2), 2)))) AS distance_km
  FROM stop_dim s JOIN candidates c ON true WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY distance_km, sourceid) AS rn
                        FROM gp) WHERE rn = 1)
SELECT b.stop_id, b.sourceid, b.distance_km, n.sourceid AS planar_sourceid
FROM best b JOIN nearest n ON n.stop_id = b.stop_id
"""

FACT_CALENDAR_ENRICHMENT_SQL = BASE_CTES + """
SELECT f.skey, f.bkey, f.weatherskey, f.temperatur, strptime(CAST(f.kdate AS VARCHAR), '%Y%m%d')::DATE AS date_actual,
       rpad(dayname(strptime(CAST(f.kdate AS VARCHAR), '%Y%m%d')), 9, ' ') AS day_name,
       isodow(strptime(CAST(f.kdate AS VARCHAR), '%Y%m%d')) >= 6 AS weekend_indr,
       CAST(f.ktime AS SMALLINT) AS military_hour,
       ['Late Night', 'Early Morning', 'Morning', 'Afternoon', 'Evening', 'Night'][f.ktime // 4 + 1]
         AS time_period_abbrev
FROM facts f
"""

# Response documents hold each landed item once, so repeated item rows count once.
OBSERVATION_DOCUMENTS_SQL = """
WITH items AS (SELECT DISTINCT ON (response_id, item_pos) * FROM obs_items),
flat AS (
  SELECT response_id, item_pos, sourceId, referenceTime,
         generate_subscripts(observations, 1) - 1 AS obs_pos, unnest(observations) AS o
  FROM items
)
SELECT response_id, item_pos, obs_pos, sourceId, referenceTime, o.elementId AS elementId, o.value AS value,
       o.unit AS unit, o.level.value AS level_value, o.timeResolution AS timeResolution, o.qualityCode AS qualityCode
FROM flat
"""

FEED_ROW_COUNTS_SQL = """
SELECT 'stops' AS table_name, count(*) AS row_count FROM feed_stops
UNION ALL SELECT 'routes', count(*) FROM feed_routes
UNION ALL SELECT 'trips', count(*) FROM feed_trips
UNION ALL SELECT 'stop_times', count(*) FROM feed_stop_times
"""

STOP_STATION_DISTANCE_BANDS_SQL = BASE_CTES + """,
listed AS (
  SELECT * FROM candidates WHERE weatherskey IN (SELECT station_id FROM report_stations WHERE enabled)
),
lp AS (
  SELECT s.stop_id, c.weatherskey AS sourceid,
         (s.latitude - c.latitude) * (s.latitude - c.latitude)
           + (s.longitude - c.longitude) * (s.longitude - c.longitude) AS distance
  FROM stop_dim s JOIN listed c ON true WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
nr AS (
  SELECT s.stop_id, s.bkey, s.latitude, s.longitude, p.sourceid FROM stop_dim s LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY distance, sourceid) AS rn FROM lp
  ) p ON s.stop_id = p.stop_id AND p.rn = 1
),
km AS (
  SELECT nr.stop_id, nr.bkey, nr.sourceid,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(st.latitude) - radians(nr.latitude)) / 2), 2)
           + cos(radians(nr.latitude)) * cos(radians(st.latitude))
             * pow(sin((radians(st.longitude) - radians(nr.longitude)) / 2), 2)))) AS distance_km
  FROM nr LEFT JOIN station_dim st ON st.weatherskey = nr.sourceid
)
SELECT stop_id, bkey, sourceid, distance_km,
       CASE WHEN distance_km IS NULL THEN 'none' WHEN distance_km < 5 THEN '0-5'
            WHEN distance_km < 10 THEN '5-10' WHEN distance_km < 25 THEN '10-25'
            WHEN distance_km < 50 THEN '25-50' WHEN distance_km < 100 THEN '50-100' ELSE '100+' END AS band
FROM km
"""


# Per reporting station, each place where cover ends, up to where it begins again: what no successful response covers.
OBSERVATION_REFETCH_PLAN_SQL = """
WITH asked AS (
  SELECT response_id, unnest(string_split(requested_sources, ',')) AS station_id,
         CAST(split_part(referencetime, '/', 1) AS TIMESTAMPTZ) AS s, CAST(split_part(referencetime, '/', 2) AS TIMESTAMPTZ) AS e,
         status_code = 200 AND error IS NULL AS ok, status_code, error.reason AS reason
  FROM obs_responses
),
listed AS (SELECT DISTINCT station_id FROM report_stations WHERE enabled),
edges AS (
  SELECT station_id, TIMESTAMPTZ '2025-03-01T00:00:00Z' AS since FROM listed
  UNION SELECT station_id, e FROM asked JOIN listed USING (station_id)
  WHERE ok AND e > TIMESTAMPTZ '2025-03-01T00:00:00Z' AND e < TIMESTAMPTZ '2025-03-31T00:00:00Z'
),
missing AS (
  SELECT station_id, since AS request_start,
         coalesce((SELECT min(greatest(s, since)) FROM asked a WHERE a.station_id = edges.station_id AND ok AND a.e > since AND a.s < TIMESTAMPTZ '2025-03-31T00:00:00Z'),
                  TIMESTAMPTZ '2025-03-31T00:00:00Z') AS request_end
  FROM edges
)
SELECT m.station_id, m.request_start, m.request_end, count(a.response_id) AS failed_attempts,
       arg_max(a.status_code, a.response_id) AS last_status_code,
       (arg_max({'reason': a.reason}, a.response_id)).reason AS last_reason
FROM missing m LEFT JOIN asked a ON a.station_id = m.station_id AND NOT a.ok AND a.s < m.request_end AND a.e > m.request_start
WHERE m.request_end > m.request_start
GROUP BY ALL
"""

# Freezing hours numbered per station: consecutive ones share the hour less their number.
FREEZING_SPELL_REPORT_SQL = BASE_CTES + """,
listed AS (SELECT * FROM readings WHERE sourceid IN (SELECT station_id FROM report_stations WHERE enabled)),
cold AS (
  SELECT sourceid, value, strptime(CAST(datek AS VARCHAR), '%Y%m%d') + to_hours(timek) AS since FROM listed WHERE value < 0.0
),
numbered AS (SELECT *, since - to_hours(CAST(row_number() OVER (PARTITION BY sourceid ORDER BY since) AS INTEGER)) AS spell FROM cold)
SELECT n.sourceid, CAST(min(since) AS TIMESTAMP) AS start_time, count(*) AS hours, min(value) AS min_value,
       (SELECT count(DISTINCT bkey) FROM stop_station s WHERE s.sourceid = n.sourceid) AS stops,
       (SELECT count(DISTINCT routekey) FROM stop_station s JOIN route_stop r USING (bkey) WHERE s.sourceid = n.sourceid) AS routes
FROM numbered n GROUP BY n.sourceid, n.spell
"""

# Every stop against every station with a reading, hour by hour.
STOP_TEMPERATURE_FALLBACK_SQL = BASE_CTES + """,
listed AS (
  SELECT * FROM readings WHERE datek = 20250315 AND sourceid IN (SELECT station_id FROM report_stations WHERE enabled)
),
located AS (
  SELECT stop_id, latitude, longitude FROM stop_dim
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
ranked AS (
  SELECT p.stop_id, r.timek, p.sourceid, p.distance, r.value,
         row_number() OVER (PARTITION BY p.stop_id, r.timek ORDER BY p.distance, p.sourceid) AS rn
  FROM stop_pairs p JOIN listed r USING (sourceid)
)
SELECT l.stop_id, CAST(h.h AS INTEGER) AS ktime, r.sourceid, r.distance, r.value AS temperatur, r.sourceid <> n.sourceid AS fallback
FROM located l CROSS JOIN range(24) h(h)
LEFT JOIN ranked r ON r.stop_id = l.stop_id AND r.timek = h.h AND r.rn = 1
LEFT JOIN nearest n ON n.stop_id = l.stop_id
"""

TRIP_TEMPERATURE_PROFILE_SQL = BASE_CTES + """,
listed AS (SELECT * FROM readings WHERE sourceid IN (SELECT station_id FROM report_stations WHERE enabled)),
timed AS (
  SELECT *, TRY_CAST(split_part(coalesce(departure_time, arrival_time), ':', 1) AS INTEGER) AS h FROM (SELECT DISTINCT * FROM feed_stop_times)
),
met AS (
  SELECT c.trip_id, c.stop_id, c.stop_sequence, r.value
  FROM timed c LEFT JOIN nearest n ON n.stop_id = c.stop_id
  LEFT JOIN listed r ON r.sourceid = n.sourceid AND r.timek = c.h % 24
    AND r.datek = CAST(strftime(DATE '2025-03-15' + CAST(c.h // 24 AS INTEGER), '%Y%m%d') AS INTEGER)
),
first_coldest AS (
  SELECT trip_id, stop_id, row_number() OVER (PARTITION BY trip_id ORDER BY value, stop_sequence, stop_id) AS rn FROM met WHERE value IS NOT NULL
)
SELECT t.trip_id, count(m.trip_id) AS calls, count(m.value) AS measured_calls, count(*) FILTER (WHERE m.value < 0.0) AS freezing_calls,
       min(m.value) AS min_temperature, max(m.value) AS max_temperature, any_value(f.stop_id) AS coldest_stop_id
FROM feed_trips t LEFT JOIN met m ON m.trip_id = t.trip_id LEFT JOIN first_coldest f ON f.trip_id = t.trip_id AND f.rn = 1
GROUP BY t.trip_id
"""
