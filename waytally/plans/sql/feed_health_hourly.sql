WITH delays AS (
    SELECT message_id, date_trunc('hour', arrived_at::TIMESTAMP) AS hour_start,
        epoch_us(arrived_at) // 1000 - ts_ms::HUGEINT AS delay, count(*) AS deliveries
    FROM sensor_messages GROUP BY ALL
),
hours AS (
    SELECT hour_start, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
        coalesce(list(delay ORDER BY delay) FILTER (abs(delay) <= 86400000), [])::BIGINT[] AS usable
    FROM delays GROUP BY hour_start
)
SELECT hour_start, deliveries, messages, messages - len(usable) AS bad_clock,
    len([delay FOR delay IN usable IF delay < 0]) AS ahead, len([delay FOR delay IN usable IF delay > 600000]) AS late,
    usable[ceil(0.5 * len(usable))::BIGINT] AS delay_p50_ms, usable[ceil(0.99 * len(usable))::BIGINT] AS delay_p99_ms
FROM hours
