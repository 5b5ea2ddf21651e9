WITH newest AS MATERIALIZED $current_trips,
qualifying AS (WITH trips AS (FROM newest) SELECT applicant_id, is_alerted FROM $qualifying_trips),
deadlines AS (SELECT applicant_id, max(dateline_dttm) AS dateline_dttm FROM $active_participants GROUP BY applicant_id)
SELECT applicant_id, dateline_dttm,
       count(*) FILTER (NOT is_alerted) AS valid_trips,
       count(*) FILTER (is_alerted) AS suspicious_trips
FROM deadlines LEFT JOIN qualifying USING (applicant_id)
WHERE dateline_dttm IS NOT NULL
GROUP BY applicant_id, dateline_dttm
