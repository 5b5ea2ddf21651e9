-- Every combination of first trip, referrer and newest terms. Of tied terms, number 1 is the one that is enrolled.
WITH terms AS (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY tied) AS terms_no
    FROM $current_terms tied
    WHERE variant = (SELECT version FROM run)
)
SELECT f.*,
       terms.*,
       u.id_user AS godfather_id,
       u.ds_name || ' ' || u.ds_surname AS godfather_fullname,
       f.first_do_local_dttm + to_days(7 * terms.week_num_limit + 1) AS dateline_dttm,
       f.applicant_id IN (SELECT applicant_id FROM participants) AS already_enrolled
FROM $first_trip_details f
JOIN users u ON lower(trim(u.ds_email, ' ')) = f.applicant_code AND u.fk_company_id <> -1
JOIN terms ON terms.region_id = f.first_do_region_id
WHERE f.applicant_code <> f.applicant_email
