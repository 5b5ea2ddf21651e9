SELECT applicant_id, dateline_dttm, sk_journey, id_journey, region_id, local_start, is_alerted
FROM (SELECT applicant_id, max(dateline_dttm) AS dateline_dttm FROM $active_participants GROUP BY applicant_id)
JOIN $described_trips USING (applicant_id)
WHERE is_completed AND local_start < dateline_dttm
