WITH starts AS (
    SELECT applicant_id, min(tm_start_utc_at) AS start, bool_or(is_alerted) AS alerted
    FROM $described_trips
    WHERE is_completed AND tm_start_utc_at IS NOT NULL AND applicant_id IN (SELECT applicant_id FROM participants)
    GROUP BY applicant_id, sk_journey
),
breaks AS (
    SELECT *, start > lag(start) OVER (PARTITION BY applicant_id ORDER BY start) + INTERVAL 300 SECOND AS opens
    FROM starts
),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY applicant_id ORDER BY start) AS run_no FROM breaks)
SELECT applicant_id, min(start) AS first_start, max(start) AS last_start, count(*) AS trip_count,
       count(*) FILTER (alerted) AS alerted_trips
FROM runs
GROUP BY applicant_id, run_no
HAVING count(*) >= 3
