WITH minutes AS (
    SELECT routeid, date_trunc('minute', arrived_at) AS start, count(*) AS admitted FROM admissions GROUP BY ALL
),
spans AS (
    SELECT routeid, start, admitted, count(*) AS in_span
    FROM minutes JOIN admissions USING (routeid)
    WHERE arrived_at >= start AND arrived_at < start + INTERVAL 1 HOUR GROUP BY ALL
)
SELECT routeid, start::DATE AS traffic_date, first(start ORDER BY in_span DESC, start) AS peak_start,
    max(in_span) AS peak_count, sum(admitted)::BIGINT AS day_count
FROM spans GROUP BY ALL
