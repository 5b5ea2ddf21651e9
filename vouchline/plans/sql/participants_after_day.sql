-- Each job sees the result of the one before under the name "participants".
WITH enrolled AS MATERIALIZED (SELECT * FROM participants UNION ALL SELECT * FROM $new_participants),
refreshed AS MATERIALIZED (WITH participants AS (FROM enrolled) SELECT * FROM $refreshed_participants),
paid AS (WITH participants AS (FROM refreshed) SELECT * FROM $marked_participants)
SELECT * FROM paid
