-- Views for the plain SQL statements of the jobs (DuckDB, with the time zone set to UTC). They compare every
-- message with every circle and sort whole histories: they are written to be evidently right, not to be fast.
WITH messages AS (
    SELECT DISTINCT * REPLACE (arrived_at::TIMESTAMP AS arrived_at) FROM sensor_messages
),
spelled AS (
    SELECT *,
        CASE WHEN regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(latitude AS DOUBLE) END AS spelled_lat,
        CASE WHEN regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(longitude AS DOUBLE) END AS spelled_lng
    FROM messages
),
-- Each message once, with all that jobs derive from a message alone.
readings AS (
    SELECT *,
        CASE WHEN isfinite(spelled_lat) THEN spelled_lat END AS lat,
        CASE WHEN isfinite(spelled_lng) THEN spelled_lng END AS lng,
        abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0) AS has_fix,
        -- Distances are taken from the chord between unit vectors, as a check on the haversine formula.
        radians(coalesce(lat, 0)) AS north,
        radians(coalesce(lng, 0)) AS east,
        [cos(north) * cos(east), cos(north) * sin(east), sin(north)] AS place,
        CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN 2 * 6371 * asin(least(1, list_distance(place, [
            cos(radians(34.06454)) * cos(radians(-96.594215)),
            cos(radians(34.06454)) * sin(radians(-96.594215)),
            sin(radians(34.06454))
        ]) / 2)) END AS km_to_point,
        abs(ts_ms::HUGEINT * 1000 - epoch_us(arrived_at)) <= 86400000000 AS has_clock,
        CASE WHEN has_clock THEN epoch_ms(ts_ms) END AS event_time,
        time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS batch_end,
        vehicleid IS NOT NULL AND routeid IS NOT NULL AND vehicletype IS NOT NULL AS is_countable
    FROM spelled
),
countable AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER history + INTERVAL 1 HOUR, true) AS is_admitted
    FROM readings WHERE is_countable
    WINDOW history AS (PARTITION BY vehicleid ORDER BY arrived_at, message_id)
),
admissions AS (
    SELECT * FROM countable WHERE is_admitted
),
in_sessions AS (
    SELECT *, count_if(is_admitted) OVER (PARTITION BY vehicleid ORDER BY arrived_at, message_id) AS session_no
    FROM countable
),
device_admissions AS (
    SELECT * FROM readings WHERE is_countable AND has_clock
    QUALIFY coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY vehicleid ORDER BY ts_ms, message_id) > 3600000, true)
),
total_log AS (
    SELECT DISTINCT * REPLACE (written_at::TIMESTAMP AS written_at) FROM total_traffic_log
),
stored_windows AS (
    SELECT routeid, vehicletype, date_trunc('minute', written_at::TIMESTAMP) AS "timestamp",
        arg_max(totalcount, (written_at, write_id)) AS totalcount
    FROM window_traffic_log GROUP BY ALL
),
-- Running totals in three series: by arrival, by device time, and by arrival on top of the stored totals.
additions AS (
    SELECT series, routeid, vehicletype, batch_end AS "timestamp", count(*) AS added, false AS is_opening
    FROM admissions, (VALUES ('arrival'), ('warm')) AS kinds(series) GROUP BY ALL
    UNION ALL
    SELECT 'device', routeid, vehicletype, time_bucket(INTERVAL 5 SECOND, event_time) + INTERVAL 5 SECOND,
        count(*), false
    FROM device_admissions GROUP BY ALL
    UNION ALL
    SELECT 'warm', routeid, vehicletype, max(written_at), arg_max(totalcount, (written_at, write_id)), true
    FROM total_log WHERE written_at < (SELECT min(arrived_at) FROM messages) GROUP BY ALL
),
running_totals AS (
    SELECT *, sum(added) OVER run::BIGINT AS totalcount, sum(if(is_opening, added, 0)) OVER run::BIGINT AS carried,
        strftime("timestamp", '%Y-%m-%d') AS recorddate
    FROM (
        SELECT *, count_if(restarts) OVER (PARTITION BY series, routeid, vehicletype ORDER BY "timestamp") AS run_no
        FROM (
            SELECT *, coalesce("timestamp" > lag("timestamp") OVER history + INTERVAL 1 HOUR, true) AS restarts
            FROM additions WINDOW history AS (PARTITION BY series, routeid, vehicletype ORDER BY "timestamp")
        )
    )
    WINDOW run AS (PARTITION BY series, routeid, vehicletype, run_no ORDER BY "timestamp")
),
committed AS (
    SELECT topic_partition, next_offset FROM consumer_commits WHERE group_name = 'monitor'
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY committed_at DESC, commit_id DESC) = 1
),
circles AS (
    SELECT kind, circle_id, radius, [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS centre
    FROM (
        SELECT 'poi' AS kind, poi_id AS circle_id, latitude, longitude, radius FROM pois
        UNION ALL
        SELECT 'geofence', geofence_id, latitude, longitude, radius FROM geofences
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(radius) AND radius >= 0
),
poi_matches AS (
    SELECT *, circle_id AS poi_id, 2 * 6371 * asin(least(1, list_distance(place, centre) / 2)) AS distance
    FROM readings, circles WHERE has_fix AND kind = 'poi' AND distance <= radius
),
geofence_matches AS (
    SELECT *, circle_id AS geofence_id, 2 * 6371 * asin(least(1, list_distance(place, centre) / 2)) AS distance
    FROM readings, circles WHERE has_fix AND kind = 'geofence' AND distance <= radius
),
tracks AS (
    SELECT *, row_number() OVER history AS step_no, lag(message_id) OVER history AS previous_message_id,
        ts_ms - lag(ts_ms) OVER history AS gap_ms,
        2 * 6371 * asin(least(1, list_distance(place, lag(place, 1, place) OVER history) / 2)) AS leg_km
    FROM readings WHERE vehicleid IS NOT NULL AND has_clock AND has_fix
    WINDOW history AS (PARTITION BY vehicleid ORDER BY ts_ms, message_id)
),
inside_circles AS (
    SELECT tracks.*, kind, circle_id, distance,
        coalesce(step_no > lag(step_no) OVER stay + 1 OR gap_ms > 3600000, true) AS enters
    FROM tracks JOIN (FROM poi_matches UNION ALL BY NAME FROM geofence_matches) USING (message_id)
    WINDOW stay AS (PARTITION BY tracks.vehicleid, kind, circle_id ORDER BY step_no)
),
visits AS (
    SELECT kind, circle_id, arg_min(message_id, step_no) AS first_message_id, vehicleid, min(event_time) AS entered_at,
        max(ts_ms) - min(ts_ms) AS dwell_ms, count(*) AS messages, min(distance) AS min_distance
    FROM (
        SELECT *, count_if(enters) OVER (PARTITION BY vehicleid, kind, circle_id ORDER BY step_no) AS visit_no
        FROM inside_circles
    )
    GROUP BY kind, circle_id, vehicleid, visit_no
),
stands AS (
    SELECT vehicleid, time_bucket(INTERVAL 5 SECOND, event_time) AS slot, arg_min(place, (ts_ms, message_id)) AS place
    FROM tracks GROUP BY ALL
),
meetings AS (
    SELECT a.vehicleid AS vehicle_a, b.vehicleid AS vehicle_b, slot,
        2 * 6371 * asin(least(1, list_distance(a.place, b.place) / 2)) AS distance
    FROM stands a JOIN stands b USING (slot) WHERE a.vehicleid < b.vehicleid AND distance <= 0.2
)
