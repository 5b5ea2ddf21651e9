WITH people AS (
    SELECT p.*,
           bool_and(state = 'obsolete' AND updated_at_utc < as_of - INTERVAL 30 DAY)
               OVER (PARTITION BY applicant_id) AS erased
    FROM participants p, run
),
payments AS (
    SELECT *, referral_bonus_id IN (
        SELECT godfather_id || '_' || applicant_id || unnest(['_referrer', '_referred']) FROM people WHERE erased
    ) AS erased
    FROM bonus_requests
)
SELECT 'participants' AS table_name, erased, applicant_id, godfather_id,
       if(erased, '', applicant_email) AS applicant_email,
       if(erased, '', applicant_fullname) AS applicant_fullname,
       if(erased, '', applicant_code) AS applicant_code,
       if(erased, '', godfather_fullname) AS godfather_fullname
FROM people
UNION ALL BY NAME
SELECT 'bonus_requests' AS table_name, erased, id, referral_bonus_id, amount, if(erased, '', explanation) AS explanation
FROM payments
