WITH roots AS (SELECT * FROM $ancestors WHERE ancestor_id NOT IN (SELECT applicant_id FROM participants))
SELECT applicant_id, parent_id, ancestor_id AS root_id, steps AS generation, ancestor_id IS NULL AS ends_in_ring
FROM $referral_parents LEFT JOIN roots USING (applicant_id)
