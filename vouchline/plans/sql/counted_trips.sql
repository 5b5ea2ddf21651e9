-- The trips that the run's version counts for each applicant and deadline. Version 2 has one row per price.
WITH in_time AS (
    SELECT t.*, d.dateline_dttm
    FROM $described_trips t
    JOIN (SELECT DISTINCT applicant_id, dateline_dttm FROM participants) d USING (applicant_id)
    WHERE t.is_completed AND t.local_start < d.dateline_dttm
)
SELECT applicant_id, dateline_dttm, time_zone, id_journey, is_alerted AS is_suspicious
FROM in_time
WHERE (SELECT version FROM run) = 'v1'
UNION ALL
SELECT applicant_id, dateline_dttm, time_zone, id_journey, ds_pricing_source IS NOT DISTINCT FROM 'strange_journey'
FROM in_time JOIN trip_totals ON fk_journey_id = sk_journey
WHERE (SELECT version FROM run) = 'v2' AND fk_end_state_id = 4 AND tm_start_utc_at::DATE <= dateline_dttm::DATE
