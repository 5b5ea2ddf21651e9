SELECT DISTINCT *,
       CASE WHEN fk_driver_id IS NULL THEN 'no_driver'
            WHEN tm_start_utc_at IS NULL THEN 'no_start'
            WHEN fk_region_id IS NULL THEN 'no_region'
            ELSE 'accepted' END AS status
FROM trips
