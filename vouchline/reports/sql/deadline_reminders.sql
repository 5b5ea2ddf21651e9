WITH running AS (
    SELECT applicant_id, godfather_id, dateline_dttm,
           conditions_required_do::BIGINT - do_num AS trips_missing,
           timezone(z.zone, timezone('UTC', (SELECT as_of FROM run))) AS local_now
    FROM $refreshed_participants p JOIN $known_zones z ON z.zone = p.timezone
    WHERE state = 'on_time' AND conditions_required_do > do_num
)
SELECT * EXCLUDE local_now, ((epoch_us(dateline_dttm) - epoch_us(local_now)) // 3600000000)::INTEGER AS hours_left
FROM running
WHERE dateline_dttm > local_now AND dateline_dttm <= local_now + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY dateline_dttm, trips_missing, godfather_id) = 1
