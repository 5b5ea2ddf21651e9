WITH starts AS (
    SELECT applicant_id, sk_journey, tm_start_utc_at AS start
    FROM $described_trips
    WHERE tm_loaded_utc_at <= tm_start_utc_at + INTERVAL 48 HOUR AND applicant_id IN (SELECT applicant_id
    FROM participants)
),
breaks AS (
    SELECT *, start > lag(start) OVER (PARTITION BY applicant_id ORDER BY start) + INTERVAL 2 HOUR AS opens FROM starts
),
shifts AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY applicant_id ORDER BY start) AS shift_no FROM breaks)
SELECT applicant_id, min(start) AS first_start, max(start) AS last_start, count(DISTINCT sk_journey) AS trip_count
FROM shifts
GROUP BY applicant_id, shift_no
