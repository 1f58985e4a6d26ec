WITH entries AS (
    SELECT circle_id AS poi_id, entered_at::DATE AS traffic_date,
        epoch(entered_at - lag(entered_at) OVER (PARTITION BY circle_id ORDER BY entered_at)) AS headway
    FROM visits WHERE kind = 'poi'
)
SELECT poi_id, traffic_date, count(*) AS headways, avg(headway) AS mean_seconds, max(headway) AS longest_seconds,
    sum(headway * headway) / nullif(2 * sum(headway), 0) AS mean_wait_seconds
FROM entries WHERE headway <= 3600 GROUP BY ALL
