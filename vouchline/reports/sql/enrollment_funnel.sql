WITH details AS MATERIALIZED (SELECT * FROM $first_trip_details WHERE applicant_email IS NOT NULL),
referred AS (
    SELECT * FROM details
    WHERE applicant_code IN (SELECT lower(trim(ds_email, ' ')) FROM users WHERE fk_company_id <> -1)
),
matches AS MATERIALIZED $candidates_of_any_date
SELECT id_driver AS applicant_id,
       CASE WHEN id_driver IN (SELECT applicant_id FROM participants) THEN 'enrolled'
            WHEN id_driver IN (SELECT applicant_id FROM matches WHERE days_ago BETWEEN 1 AND 4) THEN 'eligible'
            WHEN id_driver IN (SELECT applicant_id FROM matches) THEN 'not_recent'
            WHEN id_driver IN (SELECT applicant_id FROM referred WHERE applicant_code <> applicant_email)
                THEN 'no_terms'
            WHEN id_driver IN (SELECT applicant_id FROM referred) THEN 'self_referral'
            WHEN id_driver IN (SELECT applicant_id FROM details WHERE applicant_code <> '') THEN 'no_referrer'
            WHEN id_driver IN (SELECT applicant_id FROM details) THEN 'no_code'
            ELSE 'broken_record' END AS outcome
FROM (SELECT DISTINCT id_driver FROM first_trips JOIN drivers ON sk_driver = fk_driver_id)
