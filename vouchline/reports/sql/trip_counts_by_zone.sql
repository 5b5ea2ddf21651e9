WITH goals AS (
    SELECT DISTINCT applicant_id, dateline_dttm, conditions_required_do
    FROM participants
    WHERE if((SELECT version FROM run) = 'v1', state <> 'obsolete', state = 'on_time')
)
SELECT applicant_id, dateline_dttm, conditions_required_do, time_zone,
       count(id_journey) AS completed_trips,
       count(*) FILTER (is_suspicious) AS suspicious_trips
FROM goals JOIN $counted_trips USING (applicant_id, dateline_dttm)
GROUP BY ALL
