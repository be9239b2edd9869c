"""DuckDB SQL expressions and CTEs shared by several queries."""

from __future__ import annotations


def seconds(time_expr: str) -> str:
    """Build SQL that converts a GTFS time to seconds, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({time_expr}, '[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]') THEN "
        f"split_part({time_expr}, ':', 1)::BIGINT * 3600 + split_part({time_expr}, ':', 2)::BIGINT * 60 "
        f"+ split_part({time_expr}, ':', 3)::BIGINT END"
    )


def day(date_expr: str) -> str:
    """Build SQL that parses a YYYYMMDD string as a date, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({date_expr}, '[0-9]{{8}}') AND {date_expr} >= '0001' "
        f"THEN try_strptime({date_expr}, '%Y%m%d')::DATE END"
    )


def day_start(date_expr: str) -> str:
    """Build SQL for the start of a service day (local noon minus 12 hours) in epoch seconds."""
    return f"(epoch(timezone('Europe/Brussels', {date_expr} + INTERVAL 12 HOUR))::BIGINT - 43200)"


def epoch_seconds(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to whole epoch seconds."""
    return f"(epoch_us({timestamp_expr}) // 1000000)"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimal places."""
    return f"((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 100"


STATIONS = "stations AS (SELECT stop_id, coalesce(parent_station, stop_id) AS station_id FROM stops)"

CALLS = f"""{STATIONS},
calls AS (
    SELECT *, {seconds("arrival_time")} AS arrives, {seconds("departure_time")} AS departs,
        pickup_type IS DISTINCT FROM 1 AS boards, drop_off_type IS DISTINCT FROM 1 AS alights
    FROM stop_times LEFT JOIN stations USING (stop_id)
)"""

RUNS = f"""runs AS (
    SELECT trips.*, {day("date")} AS service_date
    FROM trips JOIN calendar_dates USING (service_id)
    WHERE exception_type = 1 AND service_date IS NOT NULL
)"""

CONNECTIONS = """connections AS (
    SELECT from_trip_id, from_stop_id, to_trip_id, to_stop_id, coalesce(max(min_transfer_time), 0) AS needed_seconds
    FROM transfers
    WHERE transfer_type IN (1, 2) AND from_trip_id || from_stop_id || to_trip_id || to_stop_id IS NOT NULL
    GROUP BY ALL
)"""

FINAL_REPORTS = """final_reports AS (
    SELECT * FROM stop_update_history
    WHERE trip_start_date IS NOT NULL AND stop_sequence IS NOT NULL
        AND arrival_delay IS NOT NULL AND stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, trip_start_date, stop_sequence
        ORDER BY fetched_at DESC, snapshot_id DESC, arrival_delay DESC, stop_id DESC, arrival_time DESC NULLS LAST
    ) = 1
)"""

LATEST_ALERTS = """latest_alerts AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY alert_id) AS first_seen FROM alert_history
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)"""

ALERT_ENTITIES = """alert_entities AS (
    SELECT snapshot_id, fetched_at, alert_id, entity.*
    FROM (SELECT snapshot_id, fetched_at, alert_id, unnest(entities) AS entity FROM alert_history)
)"""
