WITH actual AS (
    SELECT fk_driver_id, first(sk_journey ORDER BY tm_start_utc_at, sk_journey) AS true_trip,
           min(tm_start_utc_at) AS true_start_utc
    FROM $described_trips
    WHERE is_completed AND fk_driver_id IS NOT NULL AND tm_start_utc_at IS NOT NULL
    GROUP BY fk_driver_id
),
reported AS (SELECT fk_driver_id, count(*) AS reports, min(sk_journey) AS reported_trip FROM first_trips GROUP BY ALL)
SELECT fk_driver_id,
       CASE WHEN reports IS NULL THEN 'missing'
            WHEN true_trip IS NULL THEN 'no_completed_trip'
            WHEN reports > 1 THEN 'several_rows'
            WHEN reported_trip <> true_trip THEN 'wrong_trip' END AS finding,
       coalesce(reports, 0) AS reported_rows, reported_trip, true_trip, true_start_utc
FROM reported FULL JOIN actual USING (fk_driver_id)
WHERE finding IS NOT NULL
