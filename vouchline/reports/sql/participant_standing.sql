SELECT applicant_id, dateline_dttm, conditions_required_do, godfather_id, state, do_num, do_strange_num
FROM $refreshed_participants
