WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY local_start, sk_journey) AS trip_no
    FROM $valid_trips
),
goals AS (
    SELECT DISTINCT applicant_id, dateline_dttm, conditions_required_do
    FROM participants
    WHERE dateline_dttm IS NOT NULL AND conditions_required_do >= 1
)
SELECT applicant_id, dateline_dttm, conditions_required_do,
       count(sk_journey) AS valid_trips,
       min(sk_journey) FILTER (trip_no = conditions_required_do) AS deciding_trip,
       min(local_start) FILTER (trip_no = conditions_required_do) AS reached_at_local,
       coalesce(reached_at_local < dateline_dttm, false) AS in_time
FROM goals LEFT JOIN numbered USING (applicant_id)
GROUP BY applicant_id, dateline_dttm, conditions_required_do
