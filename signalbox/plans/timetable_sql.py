"""DuckDB SQL equivalents of the queries in ``plans.timetable``."""

from signalbox.plans.shared_sql import CALLS, CONNECTIONS, RUNS, day_start, percent

STATION_TOTALS_SQL = f"""
WITH {CALLS},
busiest AS (
    SELECT station_id, stop_id AS busiest_stop_id, count(*) AS n FROM calls GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n DESC, stop_id) = 1
)
SELECT station_id, stops.stop_name AS station_name, count(*) AS nb_events, count(DISTINCT trip_id) AS nb_trips,
    count(DISTINCT calls.stop_id) AS nb_platforms, busiest_stop_id, {percent("max(n)", "count(*)")} AS busiest_pct
FROM calls JOIN busiest USING (station_id) LEFT JOIN stops ON stops.stop_id = calls.station_id
GROUP BY ALL
"""

TRANSLATED_STOP_NAMES_SQL = """
WITH names AS (FROM translations WHERE table_name = 'stops' AND field_name = 'stop_name'),
wanted AS (SELECT stop_id, stop_name, unnest(['fr', 'nl', 'de', 'en']) AS code FROM stops),
found AS (
    SELECT *,
        (SELECT min(translation) FROM names WHERE lower(language) = code AND record_id = stop_id) AS by_id,
        (SELECT min(translation) FROM names
            WHERE lower(language) = code AND record_id IS NULL AND field_value = stop_name) AS by_text
    FROM wanted
)
SELECT stop_id, code AS language, coalesce(by_id, by_text, stop_name) AS display_name,
    if(by_id IS NOT NULL, 'record_id', if(by_text IS NOT NULL, 'field_value', 'none')) AS matched_by
FROM found
"""

TRIP_SUMMARIES_SQL = f"""
WITH {CALLS}, {RUNS},
ends AS (SELECT trip_id, count(*) AS n, min(stop_sequence) AS low, max(stop_sequence) AS high FROM calls GROUP BY 1)
SELECT trips.trip_id, route_id, coalesce(n, 0) AS nb_calls,
    origin.stop_id AS origin_stop_id, origin.departure_time AS origin_departure,
    goal.stop_id AS final_stop_id, goal.arrival_time AS final_arrival,
    goal.arrives - origin.departs AS duration_seconds,
    (SELECT count(*) FROM runs WHERE runs.trip_id = trips.trip_id) AS nb_days
FROM trips
LEFT JOIN ends ON ends.trip_id = trips.trip_id
LEFT JOIN calls AS origin ON origin.trip_id = trips.trip_id AND origin.stop_sequence = low
LEFT JOIN calls AS goal ON goal.trip_id = trips.trip_id AND goal.stop_sequence = high
"""

ROUTE_STOP_PATTERNS_SQL = """
SELECT route_id, direction_id, stop_pattern, count(*) AS nb_trips,
    row_number() OVER (PARTITION BY route_id, direction_id ORDER BY count(*) DESC, stop_pattern) AS place
FROM trips JOIN (
    SELECT trip_id, string_agg(coalesce(stop_id, '?'), '>' ORDER BY stop_sequence) AS stop_pattern
    FROM stop_times GROUP BY 1
) USING (trip_id)
GROUP BY 1, 2, 3
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH {CALLS},
legs AS (
    SELECT station_id AS from_station, lead(station_id) OVER trip AS to_station, lead(arrives) OVER trip - departs AS s
    FROM calls WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
),
places AS (
    SELECT stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon FROM stops
    WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)
)
SELECT from_station, to_station, count(*) AS nb_legs, min(s) AS min_seconds,
    list(s ORDER BY s)[(count(*) + 1) // 2] AS median_seconds, max(s) AS max_seconds,
    any_value(2 * 6371 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    ))) AS distance_km
FROM legs LEFT JOIN places AS a ON a.stop_id = from_station LEFT JOIN places AS b ON b.stop_id = to_station
WHERE from_station != to_station AND s >= 0
GROUP BY 1, 2
"""

TRANSFER_FEASIBILITY_SQL = f"""
WITH {CALLS}, {CONNECTIONS},
waits AS (
    SELECT *, (SELECT min(departs) FROM calls WHERE trip_id = to_trip_id AND stop_id = to_stop_id)
        - (SELECT max(arrives) FROM calls WHERE trip_id = from_trip_id AND stop_id = from_stop_id) AS wait_seconds
    FROM connections
)
SELECT *, if(wait_seconds IS NULL, 'unknown', if(wait_seconds < needed_seconds, 'too_short', 'feasible')) AS status
FROM waits
"""

DAILY_TRIP_RUNS_SQL = f"""
WITH {RUNS}
SELECT service_date, route_type, count(DISTINCT trip_id) AS nb_runs, count(DISTINCT route_id) AS nb_routes,
    count(stop_sequence) AS nb_calls
FROM runs LEFT JOIN routes USING (route_id) LEFT JOIN stop_times USING (trip_id)
GROUP BY ALL
"""

DATED_PEAK_HOURS_SQL = f"""
WITH {CALLS}, {RUNS},
hours AS (
    SELECT service_date + (departs // 86400)::INTEGER AS calendar_date, departs // 3600 % 24 AS hour_of_day,
        count(*) AS nb_departures
    FROM runs JOIN calls USING (trip_id) WHERE departs IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY calendar_date ORDER BY nb_departures DESC, hour_of_day) = 1 AS is_peak
FROM hours
"""

DATED_DEPARTURES_SQL = f"""
WITH {CALLS}, {RUNS}
SELECT station_id, service_date, count(*) AS nb_departures,
    to_timestamp({day_start("service_date")} + min(departs)) AS first_departure,
    to_timestamp({day_start("service_date")} + max(departs)) AS last_departure
FROM runs JOIN calls USING (trip_id)
WHERE boards AND departs IS NOT NULL AND station_id IS NOT NULL
GROUP BY 1, 2
"""

STOP_HEADWAYS_SQL = f"""
WITH {CALLS}, {RUNS},
gaps AS (
    SELECT stop_id, route_id, direction_id, departs - lag(departs) OVER (
        PARTITION BY stop_id, route_id, direction_id, service_date ORDER BY departs
    ) AS gap
    FROM runs JOIN calls USING (trip_id) WHERE boards AND departs IS NOT NULL AND stop_id IS NOT NULL
)
SELECT stop_id, route_id, direction_id, count(*) AS nb_gaps,
    min(gap) AS min_seconds, avg(gap) AS mean_seconds, max(gap) AS max_seconds
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""

PLATFORM_OCCUPANCY_SQL = f"""
WITH {CALLS}, {RUNS},
steps AS (
    SELECT stop_id, (service_date - DATE '0001-01-01') * 86400 + unnest([arrives, departs]) AS moment,
        unnest([1, -1]) AS step
    FROM runs JOIN calls USING (trip_id) WHERE arrives <= departs AND stop_id IS NOT NULL
),
levels AS (SELECT *, sum(step) OVER (PARTITION BY stop_id ORDER BY moment, step DESC) AS trains FROM steps)
SELECT stop_id, count(*) OVER (PARTITION BY stop_id) // 2 AS nb_visits, trains::BIGINT AS peak_trains,
    DATE '0001-01-01' + (moment // 86400)::INTEGER AS peak_date, moment % 86400 AS peak_second
FROM levels QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY trains DESC, moment) = 1
"""

ONWARD_CONNECTIONS_SQL = f"""
WITH {CALLS}, {RUNS},
moves AS (
    SELECT station_id, service_date, trip_id, unnest([0, 1]) AS leaves,
        unnest([if(alights, arrives, NULL), if(boards, departs, NULL)]) AS moment
    FROM runs JOIN calls USING (trip_id) WHERE station_id IS NOT NULL
),
met AS (
    SELECT station_id, leaves,
        sum(leaves) OVER (
            PARTITION BY station_id, service_date ORDER BY moment RANGE BETWEEN 300 FOLLOWING AND 1800 FOLLOWING
        ) AS nb_all,
        sum(leaves) OVER (
            PARTITION BY station_id, service_date, trip_id
            ORDER BY moment RANGE BETWEEN 300 FOLLOWING AND 1800 FOLLOWING
        ) AS nb_own,
        coalesce(nb_all, 0) - coalesce(nb_own, 0) AS n
    FROM moves WHERE moment IS NOT NULL
)
SELECT station_id, count(*) AS nb_arrivals, sum(n)::BIGINT AS nb_connections, count(*) FILTER (n = 0) AS nb_stranded
FROM met WHERE leaves = 0 GROUP BY 1
"""

BLOCK_OVERLAPS_SQL = f"""
WITH {CALLS}, {RUNS},
spans AS (
    SELECT trip_id, min(moment) AS low, max(moment) AS high
    FROM (SELECT trip_id, unnest([arrives, departs]) AS moment FROM calls) WHERE moment IS NOT NULL GROUP BY 1
),
duties AS (FROM runs JOIN spans USING (trip_id))
SELECT block_id, a.trip_id AS first_trip_id, b.trip_id AS second_trip_id,
    least(a.high, b.high) - greatest(a.low, b.low) AS overlap_seconds,
    count(*) AS nb_dates, min(service_date) AS first_date
FROM duties AS a JOIN duties AS b USING (block_id, service_date)
WHERE a.trip_id < b.trip_id AND overlap_seconds > 0
GROUP BY ALL
"""
