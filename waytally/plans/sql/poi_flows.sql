WITH stops AS (
    SELECT * FROM poi_matches WHERE vehicleid IS NOT NULL AND has_clock
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY radius, poi_id) = 1
),
steps AS (
    SELECT vehicleid, lag(poi_id) OVER history AS from_poi_id, poi_id AS to_poi_id,
        ts_ms - lag(ts_ms) OVER history AS gap_ms
    FROM stops WINDOW history AS (PARTITION BY vehicleid ORDER BY ts_ms, message_id)
)
SELECT from_poi_id, to_poi_id, count(*) AS moves, count(DISTINCT vehicleid) AS vehicles,
    avg(gap_ms / 1000) AS mean_seconds
FROM steps WHERE from_poi_id <> to_poi_id AND gap_ms <= 3600000 GROUP BY ALL
