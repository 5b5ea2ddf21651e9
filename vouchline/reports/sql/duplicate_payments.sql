SELECT id, referral_bonus_id, driver_id, currency,
       first_value(id) OVER in_order AS original_id,
       -amount::BIGINT AS reversal_amount,
       (created_at_utc::DATE - (first_value(created_at_utc) OVER in_order)::DATE)::INTEGER AS days_after
FROM bonus_requests
WHERE category = 'referral'
WINDOW in_order AS (PARTITION BY referral_bonus_id ORDER BY created_at_utc, id)
QUALIFY row_number() OVER in_order > 1
