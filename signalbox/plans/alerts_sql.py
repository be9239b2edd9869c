"""DuckDB SQL reference queries for ``plans.alerts``."""

from signalbox.functions.codes import CAUSES, EFFECTS
from signalbox.plans.shared_sql import (
    ALERT_ENTITIES,
    FINAL_REPORTS,
    LATEST_ALERTS,
    epoch_seconds,
)

ALERT_CAUSE_EFFECT_COUNTS_SQL = f"""
WITH {LATEST_ALERTS},
labelled AS (
    SELECT if(cause BETWEEN 1 AND 12, {list(CAUSES)}[cause], 'unspecified') AS cause_name,
        if(effect BETWEEN 1 AND 11, {list(EFFECTS)}[effect], 'unspecified') AS effect_name
    FROM latest_alerts
)
SELECT coalesce(cause_name, 'all') AS cause_label, coalesce(effect_name, 'all') AS effect_label, count(*) AS nb_alerts
FROM labelled GROUP BY CUBE (cause_name, effect_name) HAVING count(*) > 0
"""

ALERTS_BY_ROUTE_AND_STOP_SQL = f"""
WITH {LATEST_ALERTS},
named AS (SELECT alert_id, unnest(entities, recursive := true) FROM latest_alerts),
targets AS (
    SELECT 'route' AS target_kind, route_id AS target_id, alert_id, route_long_name AS target_name
    FROM named LEFT JOIN routes USING (route_id)
    UNION SELECT 'stop', stop_id, alert_id, stop_name FROM named LEFT JOIN stops USING (stop_id)
),
headlines AS (
    SELECT alert_id, text_value AS headline, language AS headline_language
    FROM (SELECT alert_id, unnest(texts, recursive := true) FROM latest_alerts)
    WHERE field_name = 'header' AND text_value != ''
    QUALIFY row_number() OVER (
        PARTITION BY alert_id
        ORDER BY CASE lower(language) WHEN 'fr' THEN 1 WHEN 'nl' THEN 2 ELSE 3 END, text_value, language NULLS FIRST
    ) = 1
)
SELECT * FROM targets LEFT JOIN headlines USING (alert_id) WHERE target_id IS NOT NULL
"""

ACTIVE_ALERTS_SQL = f"""
WITH timed AS (SELECT *, {epoch_seconds("fetched_at")} AS t FROM alert_history),
judged AS (
    SELECT *, CASE
        WHEN coalesce(len(periods), 0) = 0 THEN 'active'
        WHEN len([1 FOR p IN periods IF coalesce(p.start_time <= t, true) AND coalesce(t < p.end_time, true)]) > 0
            THEN 'active'
        WHEN len([1 FOR p IN periods IF p.start_time > t]) > 0 THEN 'upcoming'
        ELSE 'expired' END AS state
    FROM timed
)
SELECT snapshot_id, fetched_at, count(*) AS nb_alerts, count(*) FILTER (state = 'active') AS nb_active,
    count(*) FILTER (state = 'upcoming') AS nb_upcoming, count(*) FILTER (state = 'expired') AS nb_expired,
    coalesce(len(list_distinct(flatten(list([e.route_id FOR e IN entities]) FILTER (state = 'active')))), 0)
        AS nb_active_routes
FROM judged GROUP BY 1, 2
"""

ALERT_REVISIONS_SQL = """
WITH contents AS (
    SELECT alert_id, fetched_at, snapshot_id, cause, effect, json_array(
        cause,
        effect,
        list_sort(list_distinct([
            json_array(t.field_name, t.language, t.text_value)::VARCHAR FOR t IN coalesce(texts, [])
        ])),
        list_sort(list_distinct([
            json_array(e.agency_id, e.route_id, e.stop_id, e.trip_id)::VARCHAR FOR e IN coalesce(entities, [])
        ])),
        list_sort(list_distinct([json_array(p.start_time, p.end_time)::VARCHAR FOR p IN coalesce(periods, [])]))
    )::VARCHAR AS content
    FROM alert_history
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at, snapshot_id) AS n,
        n - row_number() OVER (PARTITION BY alert_id, content ORDER BY fetched_at, snapshot_id) AS island
    FROM contents
)
SELECT alert_id, row_number() OVER versions AS version_no, cause, effect, min(fetched_at) AS valid_from,
    max(fetched_at) AS last_seen, lead(min(fetched_at)) OVER versions AS valid_to, count(*) AS nb_snapshots
FROM islands GROUP BY alert_id, content, island, cause, effect
WINDOW versions AS (PARTITION BY alert_id ORDER BY min(n))
"""

ROUTE_DISRUPTION_TIME_SQL = f"""
WITH {LATEST_ALERTS},
windows AS (SELECT *, unnest(if(len(periods) > 0, periods, [NULL])) AS period FROM latest_alerts),
named AS (
    SELECT alert_id, unnest([e.route_id FOR e IN entities]) AS route_id,
        coalesce(period.start_time, {epoch_seconds("first_seen")}) AS low,
        coalesce(period.end_time, {epoch_seconds("fetched_at")}) AS high
    FROM windows
),
intervals AS (FROM named WHERE low < high AND route_id IS NOT NULL),
starts AS (
    SELECT DISTINCT route_id, low FROM intervals AS a
    WHERE NOT EXISTS (FROM intervals AS b WHERE b.route_id = a.route_id AND b.low < a.low AND a.low <= b.high)
),
ends AS (
    SELECT route_id, high FROM intervals AS a
    WHERE NOT EXISTS (FROM intervals AS b WHERE b.route_id = a.route_id AND b.low <= a.high AND a.high < b.high)
),
spells AS (
    SELECT route_id, min(high) - low AS s FROM starts JOIN ends USING (route_id) WHERE low < high GROUP BY route_id, low
)
SELECT route_id, (SELECT count(DISTINCT alert_id) FROM intervals WHERE route_id = spells.route_id) AS nb_alerts,
    count(*) AS nb_spells, sum(s)::BIGINT AS disrupted_seconds, max(s) AS longest_seconds
FROM spells GROUP BY route_id
"""

ALERT_AFFECTED_TRIPS_SQL = f"""
WITH {LATEST_ALERTS},
selectors AS (
    SELECT DISTINCT * FROM (SELECT alert_id, unnest(entities, recursive := true) FROM latest_alerts)
    WHERE coalesce(agency_id, route_id, stop_id, trip_id) IS NOT NULL
),
demands AS (
    SELECT *, list_distinct(['a' || agency_id, 'r' || route_id, 's' || stop_id, 't' || trip_id]) AS wanted,
        unnest(list_distinct(['a' || agency_id, 'r' || route_id, 's' || stop_id, 't' || trip_id])) AS trait
    FROM selectors
),
traits AS (
    SELECT trip_id AS trip, route_id AS route, unnest(['a' || agency_id, 'r' || route_id, 't' || trip_id]) AS trait
    FROM trips LEFT JOIN routes USING (route_id)
    UNION
    SELECT trip_id, route_id, unnest(['s' || stop_id, 's' || parent_station])
    FROM trips JOIN stop_times USING (trip_id) LEFT JOIN stops USING (stop_id)
),
tested AS (
    SELECT alert_id, agency_id, route_id, stop_id, trip_id, trip, route, count(*) = max(len(wanted)) AS fits
    FROM demands LEFT JOIN traits USING (trait) GROUP BY ALL
)
SELECT alert_id, agency_id, route_id, stop_id, trip_id,
    count(trip) FILTER (fits) AS nb_trips, count(DISTINCT route) FILTER (fits) AS nb_routes
FROM tested GROUP BY ALL
"""

DELAYS_UNDER_ALERTS_SQL = f"""
WITH {FINAL_REPORTS}, {ALERT_ENTITIES},
judged AS (
    SELECT route_id, arrival_delay, EXISTS (
        FROM alert_entities AS a
        WHERE a.route_id = trips.route_id AND abs(epoch_us(a.fetched_at) - epoch_us(f.fetched_at)) <= 3600000000
    ) AS under_alert
    FROM final_reports AS f JOIN trips USING (trip_id)
)
SELECT route_id, under_alert, count(*) AS nb_calls, count(*) FILTER (arrival_delay >= 300) AS nb_late,
    avg(arrival_delay) AS mean_delay
FROM judged GROUP BY ALL
"""
