SELECT vehicleid, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS messages,
    arg_min(routeid, (arrived_at, message_id)) AS first_routeid,
    arg_max(routeid, (arrived_at, message_id)) AS last_routeid, count(DISTINCT routeid) AS routes
FROM in_sessions GROUP BY vehicleid, session_no
