WITH enrolled AS MATERIALIZED $new_participants,
matches AS MATERIALIZED $enrollment_candidates
SELECT region_id,
       (SELECT count(*) FROM enrolled WHERE first_do_region_id = r.region_id) AS new_applicants,
       (SELECT count(*) FROM matches WHERE first_do_region_id = r.region_id AND already_enrolled) AS duplicates
FROM (SELECT DISTINCT region_id FROM $current_terms WHERE variant = (SELECT version FROM run)) r
