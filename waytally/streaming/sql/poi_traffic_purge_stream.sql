SELECT batch_end AS "timestamp", count(*) AS written,
    count(*) FILTER (batch_end + INTERVAL 120 SECOND <= (SELECT max(batch_end) FROM readings)) AS purged,
    count(*) FILTER (batch_end + INTERVAL 120 SECOND > (SELECT max(batch_end) FROM readings)) AS "stored"
FROM readings WHERE km_to_point <= 30 GROUP BY batch_end
