SELECT ancestor_id AS godfather_id,
       count(*) FILTER (steps = 1) AS direct_recruits,
       count(*) AS total_recruits,
       max(steps) AS generations,
       count(*) FILTER (met_target) AS successful_recruits
FROM $ancestors JOIN $referral_parents USING (applicant_id)
WHERE ancestor_id <> applicant_id
GROUP BY ancestor_id
