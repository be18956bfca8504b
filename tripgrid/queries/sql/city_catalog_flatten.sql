-- The city menu as one row per entry with its box.
WITH entries AS (
    SELECT name AS group_name, generate_subscripts(cities, 1) AS entry_no, unnest(cities) AS city
    FROM city_groups
)
SELECT
    group_name,
    entry_no::INTEGER AS entry_no,
    city.id AS city_id,
    city.name AS city_name,
    city.bounds[1][1] AS west,
    city.bounds[1][2] AS south,
    city.bounds[2][1] AS east,
    city.bounds[2][2] AS north
FROM entries
WHERE city IS NOT NULL
