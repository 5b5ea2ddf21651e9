WITH present AS (
    SELECT profile_role, external_id, count(*) AS entries,
           count(COLUMNS(* EXCLUDE (profile_role, external_id, position)))
    FROM $profile_entries
    GROUP BY profile_role, external_id
),
fields AS (
    SELECT profile_role, external_id, entries, f.*
    FROM present, LATERAL (
        VALUES (1, 'name', name), (2, 'dateline', dateline), (3, 'required_do', required_do),
               (4, 'updated_at_local', updated_at_local), (5, 'conditions_week_num', conditions_week_num),
               (6, 'conditions_godfather_amount', conditions_godfather_amount),
               (7, 'conditions_applicant_amount', conditions_applicant_amount)
    ) f(field_no, field, filled)
)
SELECT profile_role, external_id, entries,
       if(min(filled) = 0, 'rejected', 'misaligned') AS defect,
       string_agg(field, ',' ORDER BY field_no) AS missing_fields
FROM fields
WHERE filled < entries
GROUP BY profile_role, external_id, entries
