WITH counts AS (
    SELECT applicant_id, dateline_dttm,
           count(*) FILTER (is_suspicious)::INTEGER AS suspicious,
           (count(id_journey) - count(*) FILTER (is_suspicious))::INTEGER AS valid
    FROM $counted_trips
    GROUP BY applicant_id, dateline_dttm
),
judged AS (
    SELECT p AS stored, c.valid, c.suspicious, run.as_of,
           timezone(z.zone, timezone('UTC', run.as_of)) AS local_now,
           local_now - p.dateline_dttm AS overdue,
           c.valid IS NOT NULL AND if(run.version = 'v1', p.state <> 'obsolete', p.state = 'on_time') AS changes
    FROM run, participants p
    LEFT JOIN counts c ON c.applicant_id = p.applicant_id AND c.dateline_dttm = p.dateline_dttm
    LEFT JOIN $known_zones z ON z.zone = p.timezone
)
SELECT stored.* FROM judged WHERE NOT changes
UNION ALL
SELECT stored.* REPLACE (
    valid AS do_num,
    suspicious AS do_strange_num,
    as_of AS updated_at_utc,
    local_now AS updated_at_local,
    CASE WHEN overdue > INTERVAL 9 DAY THEN 'obsolete'
         WHEN overdue > INTERVAL 7 DAY THEN 'clear'
         WHEN valid >= stored.conditions_required_do THEN 'achieved'
         WHEN stored.dateline_dttm > local_now THEN 'on_time'
         ELSE 'expired' END AS state
)
FROM judged WHERE changes
