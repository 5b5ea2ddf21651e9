SELECT applicant_id, applicant_email, applicant_code, first_do_journey_id, first_do_local_dttm, first_do_region_id,
       first_do_agency_id
FROM $first_trip_details
WHERE days_ago BETWEEN 1 AND 4
  AND first_do_region_id IN (SELECT region_id FROM $current_terms WHERE variant = (SELECT version FROM run))
QUALIFY 1 = row_number() OVER (
    PARTITION BY applicant_id
    ORDER BY first_do_local_dttm, applicant_code, first_do_journey_id, first_do_region_id, first_do_agency_id,
             applicant_email
)
