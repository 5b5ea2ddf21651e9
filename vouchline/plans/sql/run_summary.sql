WITH enrolled AS MATERIALIZED (SELECT * FROM participants UNION ALL SELECT * FROM $new_participants),
staged AS (WITH participants AS (FROM enrolled) SELECT * FROM $staged_trips),
refreshed AS MATERIALIZED (WITH participants AS (FROM enrolled) SELECT * FROM $refreshed_participants),
booked AS (WITH participants AS (FROM refreshed) SELECT * FROM $new_legs)
SELECT *,
       (SELECT count(*) FROM enrolled WHERE state = 'on_time') AS running_rows,
       (SELECT count(*) FROM staged) AS staged_rows,
       (SELECT count(*) FROM booked) AS new_legs
FROM $enrollment_summary
