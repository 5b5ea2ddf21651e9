WITH applicants AS $referral_parents
SELECT own.applicant_id, own.parent_id, min(ancestor_id) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (other.is_paid) AS paid_members
FROM $ancestors a
JOIN applicants own ON own.applicant_id = a.applicant_id
JOIN applicants other ON other.applicant_id = a.ancestor_id
GROUP BY own.applicant_id, own.parent_id
HAVING bool_or(ancestor_id = own.applicant_id)
