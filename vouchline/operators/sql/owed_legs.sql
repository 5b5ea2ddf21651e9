-- The legs of achieved, unmarked rows. Of the sound legs that share an id, one is_kept.
WITH worded AS (
    SELECT created_at_utc AS enrolled_at,
           referral_bonus_id, first_do_region_id AS region_id, timezone, driver_id, amount,
           currency, currency_factor, tax_code,
           (SELECT as_of::DATE - 1 FROM run) AS amount_dated_at,
           format('Referral program. Referrer: {}. Applicant: {}', godfather_id, applicant_id) AS notes,
           format(
               (SELECT if(version = 'v1', 'Programa de referidos: {} {} ({})', 'Programa de referidos: {} {}{}')
                FROM run),
               word, applicant_fullname, applicant_email
           ) AS explanation,
           'referral' AS category,
           (SELECT as_of FROM run) AS created_at_utc,
           applicant_id, type,
           CASE WHEN timezone IS NULL THEN 'missing_timezone'
                WHEN currency IS NULL THEN 'missing_currency'
                WHEN currency_factor IS NULL THEN 'missing_currency_factor'
                WHEN tax_code IS NULL THEN 'missing_tax_code'
                WHEN length(referral_bonus_id) > 255 THEN 'overlong_referral_bonus_id'
                WHEN length(first_do_region_id) > 255 THEN 'overlong_region_id'
                WHEN length(timezone) > 255 THEN 'overlong_timezone'
                WHEN length(currency) > 255 THEN 'overlong_currency'
                WHEN length(tax_code) > 255 THEN 'overlong_tax_code' END AS reject_reason
    FROM $referral_legs
    WHERE state = 'achieved' AND bonus_request_id IS NULL
)
SELECT *,
       reject_reason IS NULL
           AND row_number() OVER (PARTITION BY referral_bonus_id, reject_reason ORDER BY worded) = 1 AS is_kept
FROM worded
