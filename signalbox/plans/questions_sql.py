"""DuckDB SQL equivalents of the queries in ``plans.questions``."""

from signalbox.plans.shared_sql import day, percent

HOUR_OF_DEPARTURE = "coalesce(try_cast(regexp_extract(left(departure_time, 2), '^[0-9]+') AS BIGINT), 0) % 24"

_LOWERCASE_STOP_NAME = (
    "translate(stop_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
IS_CENTRAL = f"({_LOWERCASE_STOP_NAME} LIKE '%valdorme-central%' OR {_LOWERCASE_STOP_NAME} LIKE '%valdorm-centraal%')"

TRIP_COUNTS = """count(*) AS total_trips,
    count(*) FILTER ('1' IN (wheelchair_accessible, bikes_allowed)) AS accessible_trips,
    count(*) FILTER (NOT list_has_any([wheelchair_accessible, bikes_allowed], ['1', '2'])) AS unknown_trips"""

PEAK_HOURS_SQL = f"""
SELECT {HOUR_OF_DEPARTURE} AS hour_of_day, count(departure_time) AS nb_departures
FROM stop_times GROUP BY ALL HAVING nb_departures > 0 ORDER BY 2 DESC, 1 LIMIT 5
"""

BUSIEST_PLATFORMS_SQL = f"""
SELECT platform_code, count(*) AS nb_events
FROM (FROM stops WHERE {IS_CENTRAL}) JOIN stop_times USING (stop_id)
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 3
"""

DESTINATION_RANKING = """
SELECT trip_headsign, count(trip_headsign) AS nb_trips FROM trips
WHERE trip_id IN (SELECT trip_id FROM stop_times WHERE stop_sequence = 1 AND departure_time < '12:00:00')
GROUP BY ALL HAVING nb_trips > 0 ORDER BY 2 DESC, 1
"""

MORNING_DESTINATIONS_SQL = f"{DESTINATION_RANKING} LIMIT 3"

SERVICE_STATS_SQL = f"""
SELECT *, last_date - first_date + 1 AS span_days, 7 * active_days / span_days AS days_per_week,
    if(7 * active_days >= 5 * span_days, 'High Frequency',
        if(7 * active_days >= 2 * span_days, 'Medium Frequency', 'Low Frequency/Special')) AS frequency_category,
    (SELECT count(*) FROM trips WHERE trips.service_id = services.service_id) AS nb_trips
FROM (
    SELECT service_id, count(*) AS active_days, min({day("date")}) AS first_date, max({day("date")}) AS last_date
    FROM calendar_dates WHERE exception_type = 1 GROUP BY ALL
) AS services
"""

SERVICE_FREQUENCY_SQL = f"""
WITH services AS ({SERVICE_STATS_SQL})
SELECT frequency_category, count(*) AS nb_services,
    {percent("count(*)", "SELECT count(*) FROM services")} AS pct_of_total
FROM services GROUP BY 1
"""

ROUTE_TOTALS_SQL = f"""
SELECT route_id, route_short_name, route_long_name, route_type, {TRIP_COUNTS},
    {percent("accessible_trips", "total_trips")} AS pct_accessible
FROM routes JOIN trips USING (route_id) GROUP BY 1, 2, 3, 4
"""

_LEAST_ACCESSIBLE = f"FROM ({ROUTE_TOTALS_SQL}) WHERE total_trips >= 10 ORDER BY pct_accessible, route_id LIMIT 10"

ACCESSIBILITY_AUDIT_SQL = (
    f"SELECT * EXCLUDE (route_id, route_type, unknown_trips) FROM ({_LEAST_ACCESSIBLE})"
)

SQL_VIEWS_SQL = f"""
SELECT 'peak_hours' AS question, row_number() OVER (ORDER BY nb_departures DESC, hour_of_day) AS place,
    hour_of_day::VARCHAR AS label, nb_departures AS amount, NULL::DOUBLE AS pct
FROM ({PEAK_HOURS_SQL})
UNION ALL
SELECT 'busiest_platforms', row_number() OVER (ORDER BY nb_events DESC, platform_code NULLS FIRST), *, NULL
FROM ({BUSIEST_PLATFORMS_SQL})
UNION ALL
SELECT 'morning_destinations', row_number() OVER (ORDER BY nb_trips DESC, trip_headsign), *, NULL
FROM ({MORNING_DESTINATIONS_SQL})
UNION ALL
SELECT 'service_frequency', row_number() OVER (ORDER BY nb_services DESC, frequency_category), *
FROM ({SERVICE_FREQUENCY_SQL})
UNION ALL
SELECT 'accessibility_audit', row_number() OVER (ORDER BY pct_accessible, route_id),
    route_long_name, total_trips, pct_accessible
FROM ({_LEAST_ACCESSIBLE})
"""
