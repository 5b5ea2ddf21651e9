WITH sources(link, key, targets) AS (
    SELECT 'trip_driver', fk_driver_id::VARCHAR, (SELECT count(*) FROM drivers WHERE sk_driver = t.fk_driver_id)
    FROM trips t
    UNION ALL
    SELECT 'trip_agency', fk_agency_id, (SELECT count(*) FROM agencies WHERE sk_agency = t.fk_agency_id) FROM trips t
    UNION ALL
    SELECT 'trip_region', fk_region_id, (SELECT count(*) FROM regions WHERE sk_region = t.fk_region_id) FROM trips t
    UNION ALL
    SELECT 'trip_end_state', fk_end_state_id, (SELECT count(*) FROM end_states WHERE sk_end_state = t.fk_end_state_id)
    FROM trips t
    UNION ALL
    SELECT 'trip_pricing', sk_journey, (SELECT count(*) FROM trip_totals WHERE fk_journey_id = t.sk_journey)
    FROM trips t
    UNION ALL
    SELECT 'first_trip_trip', sk_journey, (SELECT count(*) FROM trips WHERE sk_journey = f.sk_journey)
    FROM first_trips f
    UNION ALL
    SELECT 'first_trip_driver', fk_driver_id, (SELECT count(*) FROM drivers WHERE sk_driver = f.fk_driver_id)
    FROM first_trips f
    UNION ALL
    SELECT 'driver_user', id_driver, (SELECT count(*) FROM users WHERE id_user = d.id_driver) FROM drivers d
    UNION ALL
    SELECT 'driver_application', fk_applicant_id,
           (SELECT count(*) FROM applications WHERE sk_applicantdetail = d.fk_applicant_id)
    FROM drivers d
),
links(link) AS (
    VALUES ('trip_driver'), ('trip_agency'), ('trip_region'), ('trip_end_state'), ('trip_pricing'),
           ('first_trip_trip'), ('first_trip_driver'), ('driver_user'), ('driver_application')
)
SELECT link,
       count(targets) AS source_rows,
       count(targets) FILTER (key IS NULL) AS null_rows,
       count(key) FILTER (targets = 0) AS orphan_rows,
       count(key) FILTER (targets > 1) AS multiplied_rows,
       coalesce(sum(targets), 0)::BIGINT AS matched_pairs
FROM links LEFT JOIN sources USING (link)
GROUP BY link
