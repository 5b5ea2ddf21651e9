SELECT applicant_id, applicant_email, applicant_code, godfather_id, first_do_journey_id, first_do_local_dttm,
       first_do_region_id, dateline_dttm, already_enrolled
FROM $candidates_of_any_date
WHERE days_ago BETWEEN 1 AND 4
