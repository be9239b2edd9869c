"""DuckDB SQL equivalents of the plans in ``plans.live``: each stream's expected output after processing all input."""

from signalbox.plans.shared_sql import ALERT_ENTITIES

STREAM_CURRENT_DELAYS_SQL = """
SELECT trip_id, trip_start_date, fetched_at, stop_sequence, stop_id,
    coalesce(arrival_delay, departure_delay) AS delay_seconds,
    max(delay_seconds) OVER (PARTITION BY trip_id, trip_start_date) AS worst_delay
FROM stop_update_history
WHERE delay_seconds IS NOT NULL AND trip_start_date IS NOT NULL AND stop_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id, trip_start_date
    ORDER BY fetched_at DESC, snapshot_id DESC, stop_sequence, delay_seconds DESC, stop_id DESC NULLS LAST
) = 1
"""

STREAM_DELAY_WINDOWS_SQL = """
SELECT to_timestamp(slot * 600) AS window_start, to_timestamp(slot * 600 + 1800) AS window_end,
    count(*) AS nb_updates, count(*) FILTER (arrival_delay >= 300) AS nb_late,
    avg(arrival_delay) AS mean_delay, max(arrival_delay) AS max_delay
FROM (
    SELECT epoch_us(fetched_at) // 600000000 - unnest([0, 1, 2]) AS slot, arrival_delay
    FROM stop_update_history WHERE arrival_delay IS NOT NULL
)
GROUP BY slot
"""

STREAM_DISTINCT_UPDATES_SQL = """
SELECT DISTINCT trip_id, trip_start_date, stop_sequence, stop_id, schedule_relationship,
    arrival_delay, departure_delay
FROM stop_update_history
"""

STREAM_ALERT_EPISODES_SQL = """
WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY alert_id ORDER BY fetched_at) AS gap
    FROM alert_history
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 9000000000) OVER (PARTITION BY alert_id ORDER BY fetched_at) AS episode
    FROM marked
)
SELECT alert_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS nb_snapshots,
    list(effect ORDER BY fetched_at, snapshot_id)[-1] AS last_effect
FROM numbered GROUP BY alert_id, episode
"""

STREAM_DELAYS_WITH_ALERTS_SQL = f"""
WITH {ALERT_ENTITIES}
SELECT h.trip_id, trip_start_date, alert_id, route_id, min(h.fetched_at) AS first_late_at,
    max(arrival_delay) AS max_delay
FROM stop_update_history AS h JOIN trips USING (trip_id) JOIN alert_entities AS a USING (route_id)
WHERE trip_start_date IS NOT NULL AND arrival_delay >= 300
    AND abs(epoch_us(a.fetched_at) - epoch_us(h.fetched_at)) <= 3600000000
GROUP BY ALL
"""
