"""DuckDB SQL equivalents of the queries in ``plans.steps``."""

from signalbox.plans import questions_sql
from signalbox.plans.shared_sql import day, percent

_DEPARTURES = "SELECT trip_id, stop_sequence, stop_id, departure_time FROM stop_times"
_SERVICES = f"({questions_sql.SERVICE_STATS_SQL})"

FILTER_NOT_NULL_SQL = f"{_DEPARTURES} WHERE departure_time IS NOT NULL"

HOUR_OF_DAY_SQL = f"""
SELECT departure_time, count(*) AS nb_calls, {questions_sql.HOUR_OF_DEPARTURE} AS hour_of_day
FROM ({FILTER_NOT_NULL_SQL}) GROUP BY ALL
"""

COUNT_BY_SQL = f"SELECT hour_of_day, sum(nb_calls)::BIGINT AS nb_departures FROM ({HOUR_OF_DAY_SQL}) GROUP BY ALL"

SHARE_OF_TOTAL_SQL = f"""
SELECT *, {percent("nb_departures", "SELECT count(departure_time) FROM stop_times")} AS pct_of_total
FROM ({COUNT_BY_SQL})
"""

FILTER_STATION_NAME_SQL = f"""
SELECT stop_id, stop_name, parent_station, platform_code FROM stops WHERE {questions_sql.IS_CENTRAL}
"""

JOIN_STOP_EVENTS_SQL = """
SELECT stop_id, trip_id, stop_sequence, departure_time, stop_name, platform_code
FROM stop_times JOIN stops USING (stop_id)
"""

TOP_K_SQL = """
SELECT stop_id, count(*) AS nb_events FROM stop_times WHERE stop_id IS NOT NULL
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

FILTER_ORIGIN_STOPS_SQL = f"{_DEPARTURES} WHERE stop_sequence = 1"

FILTER_DEPARTS_BEFORE_SQL = f"{_DEPARTURES} WHERE departure_time < '12:00:00'"

JOIN_TRIP_ORIGINS_SQL = """
SELECT trip_id, trip_headsign, stop_id, departure_time
FROM trips JOIN stop_times USING (trip_id) WHERE stop_sequence = 1
"""

SORT_BY_COUNT_SQL = questions_sql.DESTINATION_RANKING

FILTER_ADDED_DATES_SQL = "SELECT * FROM calendar_dates WHERE exception_type = 1"

SERVICE_DATE_SQL = f"""
SELECT date, count(*) AS nb_services, {day("date")} AS service_date FROM ({FILTER_ADDED_DATES_SQL}) GROUP BY ALL
"""

SPAN_DAYS_SQL = f"SELECT service_id, first_date, last_date, span_days FROM {_SERVICES}"

DAYS_PER_WEEK_SQL = (
    f"SELECT service_id, active_days, span_days, days_per_week FROM {_SERVICES}"
)

CLASSIFY_FREQUENCY_SQL = (
    f"SELECT service_id, days_per_week, frequency_category FROM {_SERVICES}"
)

FLAG_ACCESSIBLE_SQL = """
SELECT trip_id, wheelchair_accessible, bikes_allowed,
    ('1' IN (wheelchair_accessible, bikes_allowed)) IS TRUE AS is_accessible
FROM trips
"""

JOIN_TRIP_ROUTES_SQL = """
SELECT route_id, route_short_name, route_long_name, route_type, trip_id FROM routes JOIN trips USING (route_id)
"""

COUNT_ACCESSIBLE_TRIPS_SQL = (
    f"SELECT route_id, {questions_sql.TRIP_COUNTS} FROM trips GROUP BY ALL"
)

HAVING_MIN_TRIPS_SQL = f"{COUNT_ACCESSIBLE_TRIPS_SQL} HAVING count(*) >= 10"

BOTTOM_K_SQL = f"""
SELECT route_id, total_trips, unknown_trips, pct_accessible FROM ({questions_sql.ROUTE_TOTALS_SQL})
WHERE total_trips >= 10 ORDER BY pct_accessible, route_id LIMIT 10
"""

PERCENTAGE_SQL = f"""
SELECT route_id, {percent("accessible_trips", "total_trips")} AS pct_accessible,
    {percent("unknown_trips", "total_trips")} AS pct_unknown
FROM ({COUNT_ACCESSIBLE_TRIPS_SQL})
"""
