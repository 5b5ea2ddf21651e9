WITH newest AS MATERIALIZED $current_trips,
valid AS MATERIALIZED (WITH trips AS (FROM newest) SELECT * FROM $valid_trips)
SELECT *,
       CASE WHEN dateline_dttm IS NOT NULL THEN
           (SELECT count(*) FROM valid v WHERE v.applicant_id = p.applicant_id AND v.local_start < p.dateline_dttm)
       END AS valid_trips
FROM participants p
