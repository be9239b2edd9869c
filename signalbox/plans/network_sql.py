"""DuckDB SQL equivalents of the plans in ``plans.network``."""

from signalbox.plans.shared_sql import CALLS

DIRECT_CONNECTIONS_SQL = f"""
WITH {CALLS}
SELECT a.station_id AS from_station, b.station_id AS to_station, count(DISTINCT trip_id) AS nb_trips,
    min(b.arrives - a.departs) FILTER (b.arrives >= a.departs) AS fastest_seconds
FROM calls AS a JOIN calls AS b USING (trip_id)
WHERE a.stop_sequence < b.stop_sequence AND a.station_id != b.station_id AND a.boards AND b.alights
GROUP BY ALL
"""
