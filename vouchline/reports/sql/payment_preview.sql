SELECT region_id, currency, currency_factor, status, count(*) AS legs, sum(amount)::BIGINT AS total_amount
FROM (
    SELECT *,
           CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN referral_bonus_id IN (SELECT referral_bonus_id FROM bonus_requests) THEN 'in_ledger'
                WHEN is_kept THEN 'new'
                ELSE 'repeated' END AS status
    FROM $owed_legs
)
GROUP BY ALL
