-- The participants row of each new applicant in the table "candidates", which the including statement defines.
SELECT *
FROM (
    SELECT applicant_id, applicant_email, applicant_fullname, first_do_journey_id, first_do_local_dttm, dateline_dttm,
           first_do_region_id, timezone, first_do_agency_id, applicant_code, godfather_id,
           0 AS do_num,
           'on_time' AS state,
           week_num_limit AS conditions_week_num,
           required_do_num AS conditions_required_do,
           amount_granted_godfather AS conditions_amount_granted_godfather,
           amount_granted_applicant AS conditions_amount_granted_applicant,
           NULL::VARCHAR AS bonus_request_id,
           (SELECT as_of FROM run) AS created_at_utc,
           (SELECT as_of FROM run) AS updated_at_utc,
           NULL::TIMESTAMP AS updated_at_local,
           0 AS do_strange_num,
           currency, currency_factor, tax_code, godfather_fullname
    FROM candidates
    WHERE terms_no = 1 AND NOT already_enrolled
) whole_row
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY first_do_local_dttm, godfather_id, whole_row) = 1
