SELECT t.id_journey AS journey_id, t.applicant_id AS driver_id, e.ds_end_state AS end_state,
       t.tm_start_utc_at AS start_at, t.region_id, totals.ds_pricing_source
FROM $described_trips t
JOIN end_states e ON e.sk_end_state = t.fk_end_state_id
JOIN trip_totals totals ON totals.fk_journey_id = t.sk_journey
WHERE t.applicant_id IS NOT NULL AND t.region_id IS NOT NULL
