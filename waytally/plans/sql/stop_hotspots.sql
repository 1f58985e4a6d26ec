WITH RECURSIVE halts AS (
    SELECT *, floor(lat * 1024)::INTEGER AS y, floor(lng * 1024)::INTEGER AS x
    FROM readings WHERE speed = 0 AND vehicleid IS NOT NULL AND has_fix
),
dense AS (
    SELECT y, x FROM halts GROUP BY ALL HAVING count(DISTINCT vehicleid) >= 3
),
reached AS (
    SELECT y, x, y AS to_y, x AS to_x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x FROM reached r JOIN dense d ON abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1
),
hotspots AS (
    SELECT y, x, min([to_y, to_x]) AS least_cell, count(*) AS cells FROM reached GROUP BY ALL
)
SELECT least_cell[1] AS cell_y, least_cell[2] AS cell_x, cells, count(*) AS messages,
    count(DISTINCT vehicleid) AS vehicles, avg(lat) AS lat, avg(lng) AS lng
FROM halts JOIN hotspots USING (y, x) GROUP BY ALL
