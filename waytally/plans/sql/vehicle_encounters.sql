SELECT vehicle_a, vehicle_b, count(*) AS slots, min(slot) AS first_slot, min(distance) AS min_distance
FROM meetings GROUP BY ALL
