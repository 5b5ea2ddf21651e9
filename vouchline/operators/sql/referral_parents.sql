SELECT applicant_id,
       first(godfather_id ORDER BY created_at_utc, godfather_id) AS parent_id,
       coalesce(bool_or(do_num >= conditions_required_do), false) AS met_target,
       count(bonus_request_id) > 0 AS is_paid
FROM participants
GROUP BY applicant_id
