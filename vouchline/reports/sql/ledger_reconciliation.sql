WITH expected AS (
    SELECT referral_bonus_id, max(amount) AS expected_amount, count(bonus_request_id) > 0 AS marked
    FROM $referral_legs
    GROUP BY referral_bonus_id
),
booked AS (
    SELECT referral_bonus_id, count(*) AS payments, sum(amount)::BIGINT AS ledger_amount
    FROM bonus_requests
    WHERE category = 'referral'
    GROUP BY referral_bonus_id
)
SELECT referral_bonus_id,
       CASE WHEN expected_amount IS NULL THEN 'no_referral'
            WHEN payments IS NULL THEN if(marked, 'lost_leg', NULL)
            WHEN payments > 1 THEN 'paid_twice'
            WHEN ledger_amount IS NULL OR ledger_amount <> expected_amount THEN 'wrong_amount'
            WHEN NOT marked THEN 'not_marked' END AS finding,
       expected_amount, coalesce(payments, 0) AS ledger_rows, ledger_amount
FROM expected FULL JOIN booked USING (referral_bonus_id)
WHERE finding IS NOT NULL
