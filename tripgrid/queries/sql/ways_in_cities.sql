-- Each way with every city whose box one of its edges touches.
WITH ways AS (
    SELECT DISTINCT id AS way_id, geometry
    FROM osm_elements
    WHERE type = 'way'
      AND len(geometry) >= 2
      AND len([v FOR v IN geometry IF abs(v.lon) <= 180 AND abs(v.lat) <= 90]) = len(geometry)
),
edges AS (
    SELECT way_id, unnest(geometry[:-2]) AS a, unnest(geometry[2:]) AS b FROM ways
),
touching AS (
    -- The box's centre is no farther from the edge's line than the box reaches in that direction.
    SELECT DISTINCT way_id, city
    FROM edges
    JOIN city_boxes
      ON least(a.lon, b.lon) <= east AND greatest(a.lon, b.lon) >= west
     AND least(a.lat, b.lat) <= north AND greatest(a.lat, b.lat) >= south
    WHERE west <= east AND south <= north
      AND abs(((west + east) / 2 - a.lon) * (b.lat - a.lat)
            - ((south + north) / 2 - a.lat) * (b.lon - a.lon))
          <= ((east - west) * abs(b.lat - a.lat) + (north - south) * abs(b.lon - a.lon)) / 2
)
SELECT
    city,
    way_id,
    len(geometry)::INTEGER AS n_vertices,
    len([
        v FOR v IN geometry IF v.lon BETWEEN west AND east AND v.lat BETWEEN south AND north
    ])::INTEGER AS n_inside
FROM touching
JOIN ways USING (way_id)
JOIN city_boxes USING (city)
