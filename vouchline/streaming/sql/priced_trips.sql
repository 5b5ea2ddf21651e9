SELECT sk_journey, fk_driver_id, t.tm_loaded_utc_at AS trip_loaded_at, p.tm_loaded_utc_at AS totals_loaded_at,
       ds_pricing_source,
       fk_journey_id IS NOT NULL AS priced,
       coalesce(ds_pricing_source = 'strange_journey', false) AS suspicious
FROM trips t
LEFT JOIN trip_totals p
  ON fk_journey_id = sk_journey
 AND p.tm_loaded_utc_at BETWEEN t.tm_loaded_utc_at - INTERVAL 6 HOUR AND t.tm_loaded_utc_at + INTERVAL 6 HOUR
WHERE fk_end_state_id = 4
