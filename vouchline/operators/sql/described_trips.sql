-- Every trips row with its driver's id, region, local start and flags. What is missing or unknown is null.
SELECT t.*,
       d.id_driver AS applicant_id,
       r.id_region AS region_id,
       z.zone AS time_zone,
       timezone(z.zone, timezone('UTC', t.tm_start_utc_at)) AS local_start,
       coalesce(e.ds_end_state = 'drop off', false) AS is_completed,
       coalesce(t.alerts LIKE '%distance_too_short%' OR t.alerts LIKE '%duration_too_short%', false) AS is_alerted,
       t.sk_journey IN (SELECT fk_journey_id FROM trip_totals WHERE ds_pricing_source = 'strange_journey') AS is_strange
FROM trips t
LEFT JOIN drivers d ON d.sk_driver = t.fk_driver_id
LEFT JOIN end_states e ON e.sk_end_state = t.fk_end_state_id
LEFT JOIN regions r ON r.sk_region = t.fk_region_id
LEFT JOIN $known_zones z ON z.zone = r.ds_time_zone
