-- Every applicant with each of their ancestors, at the fewest steps.
WITH RECURSIVE parents AS $referral_parents,
walks(applicant_id, ancestor_id, steps, visited) AS (
    SELECT applicant_id, parent_id, 1, [parent_id] FROM parents
    UNION ALL
    SELECT w.applicant_id, p.parent_id, w.steps + 1, list_append(w.visited, p.parent_id)
    FROM walks w JOIN parents p ON p.applicant_id = w.ancestor_id
    WHERE NOT list_contains(w.visited, p.parent_id)
)
SELECT applicant_id, ancestor_id, steps FROM walks
