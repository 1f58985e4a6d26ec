WITH deliveries AS (
    SELECT date_trunc('hour', arrived_at::TIMESTAMP) AS hour_start,
        time_bucket(INTERVAL 5 SECOND, arrived_at::TIMESTAMP) + INTERVAL 5 SECOND AS batch_end,
        count(*) OVER (PARTITION BY batch_end) AS in_batch,
        count(*) OVER (PARTITION BY batch_end, topic_partition) AS in_partition
    FROM sensor_messages
)
SELECT hour_start, count(*) AS deliveries, first(batch_end ORDER BY in_batch DESC, batch_end) AS peak_batch_end,
    max(in_batch) AS peak_batch_deliveries, max(in_partition) AS peak_partition_deliveries
FROM deliveries GROUP BY hour_start
