WITH slots AS (
    SELECT routeid, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS slot_start, count(*) AS totalcount
    FROM admissions GROUP BY ALL
)
SELECT s.routeid, slot_start, totalcount, count(a.message_id) / 8 AS baseline
FROM slots s LEFT JOIN admissions a
    ON a.routeid = s.routeid AND arrived_at >= slot_start - INTERVAL 2 HOUR AND arrived_at < slot_start
GROUP BY ALL HAVING totalcount >= 5 AND totalcount > 3 * baseline
