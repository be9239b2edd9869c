"""DuckDB SQL equivalents of the plans in ``plans.delays``."""

from signalbox.plans.shared_sql import (
    CALLS,
    CONNECTIONS,
    FINAL_REPORTS,
    RUNS,
    STATIONS,
    day,
    day_start,
    epoch_seconds,
    percent,
)

REALTIME_VS_SCHEDULE_SQL = f"""
WITH {CALLS}, {FINAL_REPORTS}
SELECT trip_id, trip_start_date, stop_sequence, f.stop_id, f.arrival_time, arrival_delay, route_id,
    calls.boards IS NOT NULL AS in_timetable, calls.stop_id AS planned_stop_id,
    {day_start(day("trip_start_date"))} + arrives AS planned_arrival,
    f.arrival_time - planned_arrival AS computed_delay
FROM final_reports AS f LEFT JOIN trips USING (trip_id) LEFT JOIN calls USING (trip_id, stop_sequence)
"""

ROUTE_PUNCTUALITY_SQL = f"""
WITH {FINAL_REPORTS}
SELECT route_id, count(*) AS nb_calls, count(*) FILTER (arrival_delay >= 300) AS nb_late,
    {percent("nb_calls - nb_late", "nb_calls")} AS pct_on_time, avg(arrival_delay) AS mean_delay,
    list(arrival_delay ORDER BY arrival_delay)[(nb_calls + 1) // 2] AS median_delay,
    list(arrival_delay ORDER BY arrival_delay)[(9 * nb_calls + 9) // 10] AS p90_delay
FROM final_reports LEFT JOIN trips USING (trip_id) GROUP BY 1
"""

STATION_HOUR_DELAYS_SQL = f"""
WITH {CALLS}, {FINAL_REPORTS}
SELECT stations.station_id, arrives // 3600 % 24 AS hour_of_day, count(*) AS nb_calls,
    count(*) FILTER (arrival_delay >= 300) AS nb_late, avg(arrival_delay) AS mean_delay,
    max(arrival_delay) AS max_delay
FROM final_reports JOIN stations USING (stop_id) JOIN calls USING (trip_id, stop_sequence)
WHERE arrives IS NOT NULL GROUP BY ALL
"""

SEGMENT_DELAY_GAIN_SQL = f"""
WITH {STATIONS}, {FINAL_REPORTS},
legs AS (
    SELECT station_id AS from_station, lead(station_id) OVER run AS to_station,
        lead(arrival_delay) OVER run - arrival_delay AS gain
    FROM final_reports LEFT JOIN stations USING (stop_id)
    WINDOW run AS (PARTITION BY trip_id, trip_start_date ORDER BY stop_sequence)
)
SELECT from_station, to_station, count(*) AS nb_legs, count(*) FILTER (gain > 0) AS nb_losing,
    count(*) FILTER (gain < 0) AS nb_recovering, sum(gain)::BIGINT AS total_gain,
    list(gain ORDER BY gain)[(nb_legs + 1) // 2] AS median_gain
FROM legs WHERE from_station IS NOT NULL AND to_station IS NOT NULL GROUP BY 1, 2
"""

CALL_STATUS_COUNTS_SQL = """
WITH coded AS (
    SELECT trip_id, trip_start_date, coalesce(schedule_relationship, 0) AS code FROM stop_update_history
    WHERE trip_start_date IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, trip_start_date, stop_sequence ORDER BY fetched_at DESC, snapshot_id DESC, code DESC
    ) = 1
),
judged AS (
    SELECT *, min(code) OVER run = max(code) OVER run AS is_whole
    FROM coded WINDOW run AS (PARTITION BY trip_id, trip_start_date)
)
SELECT route_id, trip_start_date, code, count(*) AS nb_calls, count(DISTINCT trip_id) AS nb_runs,
    count(DISTINCT trip_id) FILTER (is_whole) AS nb_whole_runs
FROM judged LEFT JOIN trips USING (trip_id) GROUP BY ALL
"""

REALTIME_COVERAGE_SQL = f"""
WITH {RUNS},
observed AS (
    SELECT DISTINCT trip_id, {day("trip_start_date")} AS service_date, 1 AS seen
    FROM stop_update_history WHERE service_date IS NOT NULL
),
scheduled AS (SELECT trip_id, service_date, 1 AS due FROM runs SEMI JOIN observed USING (service_date))
SELECT service_date, route_id, count(due) AS nb_scheduled, count(due + seen) AS nb_covered,
    count(seen) - nb_covered AS nb_unscheduled, {percent("nb_covered", "nb_scheduled")} AS pct_covered
FROM (FROM scheduled FULL JOIN observed USING (trip_id, service_date)) JOIN trips USING (trip_id)
GROUP BY 1, 2
"""

FORECAST_ERROR_BY_HORIZON_SQL = f"""
WITH {FINAL_REPORTS},
forecasts AS (
    SELECT DISTINCT trip_id, trip_start_date, stop_sequence, h.fetched_at,
        f.arrival_time - {epoch_seconds("h.fetched_at")} AS horizon, h.arrival_delay - f.arrival_delay AS miss
    FROM final_reports AS f JOIN stop_update_history AS h USING (trip_id, trip_start_date, stop_sequence)
    WHERE h.fetched_at < f.fetched_at AND horizon >= 0 AND miss IS NOT NULL
)
SELECT least(horizon // 600 * 10, 120) AS horizon_minutes, count(*) AS nb_forecasts, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error, count(*) FILTER (abs(miss) <= 60) AS nb_within_minute
FROM forecasts GROUP BY 1
"""

PROPAGATE_DELAYS_SQL = f"""
WITH {FINAL_REPORTS},
reports AS (FROM final_reports SEMI JOIN stop_times USING (trip_id, stop_sequence))
SELECT trip_id, trip_start_date, planned.stop_sequence, planned.stop_id,
    max(reports.stop_sequence) FILTER (reports.stop_sequence <= planned.stop_sequence) AS source_sequence,
    arg_max(arrival_delay, reports.stop_sequence) FILTER (reports.stop_sequence <= planned.stop_sequence)
        AS delay_seconds
FROM reports JOIN stop_times AS planned USING (trip_id) GROUP BY ALL
"""


def _build_latest_time_subquery(time_column: str, prefix: str) -> str:
    return f"""(
    SELECT trip_id AS {prefix}_trip_id, stop_id AS {prefix}_stop_id, trip_start_date,
        last({time_column} ORDER BY fetched_at, snapshot_id, {time_column}) AS {time_column}
    FROM stop_update_history WHERE {time_column} IS NOT NULL GROUP BY 1, 2, 3
)"""


MISSED_TRANSFERS_SQL = f"""
WITH {CONNECTIONS}
SELECT from_trip_id, from_stop_id, to_trip_id, to_stop_id, trip_start_date,
    departure_time - arrival_time - needed_seconds AS slack_seconds, slack_seconds < 0 AS is_missed
FROM connections
JOIN {_build_latest_time_subquery("arrival_time", "from")} USING (from_trip_id, from_stop_id)
JOIN {_build_latest_time_subquery("departure_time", "to")} USING (to_trip_id, to_stop_id, trip_start_date)
"""

CHRONIC_LATE_TRIPS_SQL = f"""
WITH {FINAL_REPORTS},
runs AS (
    SELECT trip_id, {day("trip_start_date")} AS run_date, arg_max(arrival_delay, stop_sequence) >= 300 AS late
    FROM final_reports WHERE run_date IS NOT NULL GROUP BY 1, 2
),
islands AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS nb_runs,
        count(*) FILTER (late) OVER (PARTITION BY trip_id) AS nb_late_runs,
        row_number() OVER (PARTITION BY trip_id ORDER BY run_date)
            - row_number() OVER (PARTITION BY trip_id, late ORDER BY run_date) AS island
    FROM runs
)
SELECT trip_id, nb_runs, nb_late_runs, count(*) AS longest_streak,
    min(run_date) AS streak_start, max(run_date) AS streak_end
FROM islands WHERE late GROUP BY trip_id, nb_runs, nb_late_runs, island HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY longest_streak DESC, streak_start) = 1
"""

PLATFORM_CHANGES_SQL = f"""
WITH {CALLS}, {FINAL_REPORTS}
SELECT station_id, calls.stop_id AS planned_stop_id, f.stop_id AS actual_stop_id, count(*) AS nb_changes,
    count(DISTINCT trip_id) AS nb_trips, count(*) FILTER (arrival_delay >= 300) AS nb_late
FROM final_reports AS f JOIN stations USING (stop_id) JOIN calls USING (trip_id, stop_sequence, station_id)
WHERE calls.stop_id != f.stop_id GROUP BY ALL
"""

KNOCK_ON_DELAYS_SQL = f"""
WITH {CALLS}, {RUNS}, {FINAL_REPORTS},
duties AS (
    SELECT block_id, trip_id, service_date, min(moment) AS low, max(moment) AS high,
        row_number() OVER (PARTITION BY block_id, service_date ORDER BY min(moment), trip_id) AS n
    FROM runs JOIN (SELECT trip_id, unnest([arrives, departs]) AS moment FROM calls) USING (trip_id)
    WHERE moment IS NOT NULL GROUP BY 1, 2, 3
),
reported AS (
    FROM duties JOIN (
        SELECT trip_id, {day("trip_start_date")} AS service_date,
            arg_min(arrival_delay, stop_sequence) AS first_delay, arg_max(arrival_delay, stop_sequence) AS last_delay
        FROM final_reports GROUP BY ALL
    ) USING (trip_id, service_date)
)
SELECT block_id, a.trip_id AS from_trip_id, b.trip_id AS to_trip_id, b.low - a.high AS layover_seconds,
    count(*) AS nb_days, count(*) FILTER (a.last_delay > b.low - a.high) AS nb_overruns,
    avg(a.last_delay) AS mean_incoming_delay, avg(b.first_delay) AS mean_outgoing_delay
FROM reported AS a JOIN reported AS b USING (block_id, service_date)
WHERE b.n = a.n + 1 AND b.low >= a.high GROUP BY ALL
"""
