SELECT applicant_id, godfather_id, dateline_dttm, state, do_num, do_strange_num, bonus_request_id,
       created_at_utc, updated_at_utc
FROM $versions_of_three_days
WHERE version_no = 3
