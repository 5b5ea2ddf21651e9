SELECT (SELECT count(DISTINCT applicant_id) FROM participants WHERE state <> 'obsolete') AS active_before,
       (SELECT count(*) FROM $new_participants) AS new_applicants,
       (SELECT count(*) FROM $enrollment_candidates WHERE already_enrolled) AS duplicates
