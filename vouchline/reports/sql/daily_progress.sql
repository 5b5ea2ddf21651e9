WITH spans AS (
    SELECT applicant_id, min(first_do_local_dttm)::DATE AS first_day, max(dateline_dttm) AS deadline
    FROM participants
    GROUP BY applicant_id
    HAVING deadline IS NOT NULL
),
calendar AS (
    SELECT applicant_id, deadline,
           unnest(generate_series(first_day, least(deadline, (SELECT as_of FROM run))::DATE, INTERVAL 1 DAY))::DATE
               AS progress_date
    FROM spans
)
SELECT c.applicant_id, progress_date,
       count(*) FILTER (local_start::DATE = progress_date) AS trips_that_day,
       count(*) FILTER (local_start::DATE <= progress_date) AS trips_so_far
FROM calendar c LEFT JOIN $valid_trips t ON t.applicant_id = c.applicant_id AND t.local_start < c.deadline
GROUP BY c.applicant_id, progress_date
