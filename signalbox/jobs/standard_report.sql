-- The five standard questions as one report, in Spark SQL.
-- The parameter station_names lists the names of the station whose platforms are ranked.
WITH hours AS (
    SELECT bigint('0' || regexp_extract(departure_time, '^[0-9]{0,2}', 0)) % 24 AS hour_of_day, count(*) AS amount
    FROM stop_times
    WHERE departure_time IS NOT NULL
    GROUP BY ALL
),
platforms AS (
    SELECT platform_code AS label, sum(nb_calls) AS amount
    FROM (SELECT stop_id, count(*) AS nb_calls FROM stop_times GROUP BY ALL)
    JOIN stops USING (stop_id)
    WHERE exists(:station_names, name -> contains(
        translate(stop_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ))
    GROUP BY ALL
),
destinations AS (
    SELECT trip_headsign AS label, count(*) AS amount
    FROM trips
    WHERE trip_headsign IS NOT NULL
        AND trip_id IN (SELECT trip_id FROM stop_times WHERE stop_sequence = 1 AND departure_time < '12:00:00')
    GROUP BY ALL
),
services AS (
    SELECT 7 * count(*) / (datediff(max(day), min(day)) + 1) AS rate
    FROM (
        SELECT service_id, try_to_date(regexp_substr(`date`, '^(?!0000)[0-9]{8}$'), 'yyyyMMdd') AS parsed,
            if(length(`date`) = 8, parsed, NULL) AS day
        FROM calendar_dates
        WHERE exception_type = 1
    )
    GROUP BY service_id
),
bands AS (
    SELECT if(rate >= 5, 'High Frequency', if(rate >= 2, 'Medium Frequency', 'Low Frequency/Special')) AS label,
        count(*) AS amount
    FROM services
    GROUP BY ALL
),
lines AS (
    SELECT route_id, route_long_name AS label, amount, (20000 * nb_accessible + amount) div (2 * amount) / 100D AS pct
    FROM (
        SELECT route_id, count(*) AS amount, count_if('1' IN (wheelchair_accessible, bikes_allowed)) AS nb_accessible
        FROM trips
        GROUP BY ALL
    )
    JOIN routes USING (route_id)
    WHERE amount >= 10
),
answers (question, label, amount, pct, score, tie) AS (
    (SELECT 'peak_hours', string(hour_of_day), amount, double(NULL), -amount, lpad(hour_of_day, 2, '0')
        FROM hours ORDER BY amount DESC, hour_of_day LIMIT 5)
    UNION ALL
    (SELECT 'busiest_platforms', label, amount, NULL, -amount, label AS tie
        FROM platforms ORDER BY amount DESC, tie LIMIT 3)
    UNION ALL
    (SELECT 'morning_destinations', label, amount, NULL, -amount, label AS tie
        FROM destinations ORDER BY amount DESC, tie LIMIT 3)
    UNION ALL
    (SELECT 'service_frequency', label, amount, NULL, -amount, label AS tie FROM bands)
    UNION ALL
    (SELECT 'accessibility_audit', label, amount, pct, pct AS score, route_id
        FROM lines ORDER BY score, route_id LIMIT 10)
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY question ORDER BY score, tie) AS place,
        sum(amount) OVER (PARTITION BY question) AS total
    FROM answers
)
SELECT question, bigint(place) AS place, label, amount,
    if(question = 'service_frequency', (20000 * amount + total) div (2 * total) / 100D, pct) AS pct
FROM ranked
ORDER BY question, place
