WITH first_rows AS MATERIALIZED (
    SELECT * FROM participants whole_row
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY created_at_utc, whole_row) = 1
),
legs AS (WITH participants AS (FROM first_rows) SELECT * FROM $referral_legs)
SELECT first_do_region_id AS region_id, currency, currency_factor,
       CASE WHEN state = 'achieved' THEN 'due'
            WHEN state = 'on_time' THEN 'possible'
            WHEN state IN ('clear', 'obsolete') AND do_num >= conditions_required_do THEN 'lapsed' END AS bucket,
       count(DISTINCT applicant_id) AS applicants, count(*) AS legs, sum(amount)::BIGINT AS total_amount
FROM legs
WHERE bonus_request_id IS NULL AND bucket IS NOT NULL
  AND referral_bonus_id NOT IN (SELECT referral_bonus_id FROM bonus_requests)
GROUP BY ALL
