-- Whether each way is rideable, or the first tag rule that excludes it.
SELECT DISTINCT
    id AS way_id,
    tags['highway'] AS highway,
    CASE
        WHEN tags['highway'] IS NULL THEN 'no_highway'
        WHEN tags['highway'] IN ('motorway', 'motorway_link', 'steps') THEN 'highway'
        WHEN tags['indoor'] = 'yes' THEN 'indoor'
        WHEN length(tags['level']) > 0 THEN 'level'
        WHEN length(tags['subway']) > 0 THEN 'subway'
        WHEN regexp_matches(tags['layer'], '-[2-5]') THEN 'layer'
        ELSE 'rideable'
    END AS verdict
FROM osm_elements
WHERE type = 'way'
