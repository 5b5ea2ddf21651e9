WITH candidates AS $candidates_of_any_date
SELECT applicant_id, godfather_id, first_do_journey_id, first_do_local_dttm, dateline_dttm, first_do_region_id,
       conditions_required_do
FROM $best_candidates
