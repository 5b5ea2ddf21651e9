WITH paid AS (
    SELECT referral_bonus_id, driver_id, currency, count(*) AS ledger_rows, sum(amount)::BIGINT AS paid_amount
    FROM bonus_requests
    WHERE category = 'referral'
    GROUP BY ALL
),
referrals AS (
    SELECT godfather_id || '_' || applicant_id || unnest(['_referrer', '_referred']) AS referral_bonus_id,
           dateline_dttm, conditions_required_do, valid_trips
    FROM $recounted_participants
),
judged AS (
    SELECT referral_bonus_id, conditions_required_do, valid_trips,
           CASE WHEN bool_or(valid_trips >= conditions_required_do) OVER same_id THEN 'earned'
                WHEN bool_or(dateline_dttm IS NULL) OVER same_id THEN 'no_deadline'
                WHEN bool_or(conditions_required_do IS NULL) OVER same_id THEN 'no_target'
                ELSE 'unearned' END AS verdict
    FROM referrals
    WINDOW same_id AS (PARTITION BY referral_bonus_id)
    QUALIFY 1 = row_number() OVER (
        same_id ORDER BY conditions_required_do - valid_trips, conditions_required_do, valid_trips
    )
)
SELECT paid.*, coalesce(verdict, 'no_referral') AS finding, conditions_required_do, valid_trips
FROM paid LEFT JOIN judged USING (referral_bonus_id)
WHERE finding <> 'earned'
