WITH judged AS (
    SELECT applicant_id, godfather_id, state, dateline_dttm,
           timezone(z.zone, timezone('UTC', (SELECT as_of FROM run))) AS local_now
    FROM $refreshed_participants p LEFT JOIN $known_zones z ON z.zone = p.timezone
    WHERE state <> 'obsolete'
)
SELECT applicant_id, godfather_id, state, dateline_dttm,
       CASE WHEN dateline_dttm IS NULL THEN 'no_deadline'
            WHEN local_now IS NULL THEN 'no_zone'
            WHEN dateline_dttm < local_now - INTERVAL 9 DAY
                THEN if(state = 'on_time', 'no_trips', 'frozen') END AS reason,
       (local_now::DATE - dateline_dttm::DATE)::INTEGER AS days_overdue
FROM judged
WHERE reason IS NOT NULL
