WITH cohorts AS (
    SELECT applicant_id, first_do_region_id AS region_id, date_trunc('week', created_at_utc)::DATE AS cohort_week
    FROM participants
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY created_at_utc, first_do_region_id) = 1
)
SELECT region_id, cohort_week,
       count(DISTINCT applicant_id) AS enrolled,
       count(DISTINCT applicant_id) FILTER (do_num > 0) AS driving,
       count(DISTINCT applicant_id) FILTER (do_num >= conditions_required_do) AS met_target,
       count(DISTINCT applicant_id) FILTER (bonus_request_id IS NOT NULL) AS paid,
       met_target / enrolled AS conversion
FROM cohorts JOIN participants USING (applicant_id)
GROUP BY region_id, cohort_week
