-- Distinct records per city and day, divided by whether their path is null or JSON.
WITH records AS (
    SELECT DISTINCT *, path IS NULL OR json_valid(path) AS is_stored FROM routes_raw
)
SELECT
    city,
    started_at::DATE AS start_date,
    count(*) FILTER (is_stored) AS n_stored,
    count(*) FILTER (NOT is_stored) AS n_quarantined,
    coalesce(sum(length(path)) FILTER (is_stored), 0)::BIGINT AS path_chars
FROM records
GROUP BY ALL
