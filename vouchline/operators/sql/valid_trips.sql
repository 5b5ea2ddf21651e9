SELECT applicant_id, sk_journey, min(local_start) AS local_start
FROM $described_trips
WHERE is_completed AND NOT is_strange AND local_start IS NOT NULL
GROUP BY applicant_id, sk_journey
