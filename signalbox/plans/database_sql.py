"""DuckDB SQL equivalents of the plans in ``plans.database``."""

from signalbox.plans.shared_sql import ALERT_ENTITIES, RUNS, day

WRITE_TABLE_SQL = "SELECT * FROM stop_times"

_LOOKUP_COLUMNS = {
    "stop_times": "trip_id stop_id",
    "trips": "route_id service_id",
    "calendar_dates": "service_id date",
    "stops": "stop_name",
    "stop_update_history": "trip_id stop_id snapshot_id",
    "alert_texts": "alert_id",
    "alert_entities": "route_id stop_id",
}

WRITE_CLUSTERED_SQL = f"""
WITH {ALERT_ENTITIES}, alert_texts AS (SELECT alert_id, unnest(texts) FROM alert_history)
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS lookup_column, coalesce(sum(n), 0)::BIGINT AS nb_rows,
        count({column}) AS nb_values, coalesce(max(n) FILTER ({column} IS NOT NULL), 0) AS largest_lookup
    FROM (SELECT {column}, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, columns in _LOOKUP_COLUMNS.items()
    for column in columns.split()
)

_CALL_STATE_COLUMNS = "stop_id, schedule_relationship, arrival_time, arrival_delay, departure_time, departure_delay"

COMPACT_STOP_UPDATES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, trip_start_date, stop_sequence
        ORDER BY fetched_at, snapshot_id, {_CALL_STATE_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST
    ) AS n
    FROM stop_update_history WHERE trip_start_date IS NOT NULL AND stop_sequence IS NOT NULL
),
islands AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY trip_id, trip_start_date, stop_sequence, {_CALL_STATE_COLUMNS} ORDER BY n
    ) AS island
    FROM numbered
)
SELECT trip_id, trip_start_date, stop_sequence,
    row_number() OVER (PARTITION BY trip_id, trip_start_date, stop_sequence ORDER BY min(n)) AS version_no,
    {_CALL_STATE_COLUMNS}, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS nb_rows
FROM islands GROUP BY trip_id, trip_start_date, stop_sequence, {_CALL_STATE_COLUMNS}, island
"""

RUN_PERFORMANCE_MART_SQL = f"""
WITH {ALERT_ENTITIES}, {RUNS},
states AS (
    SELECT *, {day("trip_start_date")} AS service_date,
        if(stop_sequence IS NULL, NULL, coalesce(arrival_delay, departure_delay)) AS delay
    FROM stop_update_history WHERE service_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, trip_start_date, stop_sequence
        ORDER BY fetched_at DESC, snapshot_id DESC, schedule_relationship DESC, arrival_delay DESC, departure_delay DESC
    ) = 1
),
outcomes AS (
    SELECT service_date, trip_id, count(stop_sequence) AS nb_reported,
        count(stop_sequence) FILTER (schedule_relationship != 0) AS nb_irregular,
        arg_min(delay, stop_sequence) AS first_delay, arg_max(delay, stop_sequence) AS last_delay,
        max(delay) AS max_delay
    FROM states GROUP BY ALL
),
scheduled AS (SELECT service_date, trip_id, true AS runs FROM runs SEMI JOIN outcomes USING (service_date)),
listed AS (
    FROM outcomes FULL JOIN scheduled USING (service_date, trip_id)
    LEFT JOIN (SELECT trip_id, route_id FROM trips) USING (trip_id)
)
SELECT service_date, trip_id, route_id, runs IS NOT NULL AS is_scheduled,
    (SELECT count(*) FROM stop_times WHERE stop_times.trip_id = listed.trip_id) AS nb_planned,
    coalesce(nb_reported, 0) AS nb_reported, coalesce(nb_irregular, 0) AS nb_irregular,
    first_delay, last_delay, max_delay,
    (
        SELECT count(DISTINCT alert_id) FROM alert_entities AS named
        WHERE timezone('Europe/Brussels', fetched_at::TIMESTAMPTZ)::DATE = service_date
            AND if(named.trip_id IS NULL, named.route_id = listed.route_id, named.trip_id = listed.trip_id)
    ) AS nb_alerts
FROM listed
"""
