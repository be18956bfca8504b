-- The distinct raw records, with each delivered trip id replaced by its latest delivery.
WITH latest AS (
    SELECT DISTINCT trip_id, path, started_at, finished_at, city, delivered_at
    FROM route_updates
    WHERE trip_id IS NOT NULL
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY trip_id)
),
merged AS (
    SELECT * FROM latest
    UNION
    SELECT trip_id, path, started_at, finished_at, city, NULL
    FROM routes_raw ANTI JOIN latest USING (trip_id)
)
SELECT trip_id, started_at, finished_at, city, length(path)::INTEGER AS path_chars, delivered_at
FROM merged
