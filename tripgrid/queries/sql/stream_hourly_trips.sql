-- Distinct trips per city in each clock hour and in the five hours around it.
WITH shifted AS (
    SELECT city, trip_id, date_trunc('hour', started_at) AS own_hour, unnest(range(-2, 3)) AS shift
    FROM routes_raw
    WHERE trip_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT
    city,
    own_hour + to_hours(shift) AS hour_start,
    count(DISTINCT trip_id) FILTER (shift = 0) AS hour_trips,
    count(DISTINCT trip_id) AS window_trips
FROM shifted
GROUP BY ALL
