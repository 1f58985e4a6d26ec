SELECT routeid, vehicletype, batch_end, count(*) AS messages, count(DISTINCT vehicleid) AS vehicles,
    count(*) FILTER (is_admitted) AS admitted
FROM countable GROUP BY ALL
