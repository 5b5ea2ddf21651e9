WITH weeks AS (
    SELECT DISTINCT applicant_id, date_trunc('week', dt_start_local_at)::DATE AS week
    FROM $described_trips
    WHERE is_completed AND applicant_id IS NOT NULL AND dt_start_local_at IS NOT NULL
),
starters AS (
    SELECT applicant_id, min(week) AS cohort_week, applicant_id IN (SELECT applicant_id FROM participants) AS referred
    FROM weeks
    GROUP BY applicant_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, referred) AS cohort_size FROM starters)
SELECT cohort_week, referred, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(*) AS active_drivers, count(*) / cohort_size AS retention
FROM sized JOIN weeks USING (applicant_id)
GROUP BY cohort_week, referred, week_no, cohort_size
