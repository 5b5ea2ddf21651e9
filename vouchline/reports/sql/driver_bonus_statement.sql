WITH months AS (
    SELECT driver_id, currency, currency_factor,
           date_trunc('month', coalesce(amount_dated_at, created_at_utc::DATE))::DATE AS month_start,
           count(*) AS requests,
           coalesce(sum(amount) FILTER (right(referral_bonus_id, 9) = '_referrer'), 0)::BIGINT AS as_referrer,
           coalesce(sum(amount) FILTER (right(referral_bonus_id, 9) = '_referred'), 0)::BIGINT AS as_referred,
           coalesce(sum(amount), 0)::BIGINT AS total
    FROM bonus_requests
    GROUP BY ALL
)
SELECT * EXCLUDE total,
       total - as_referrer - as_referred AS other_amount,
       (sum(total) OVER (PARTITION BY driver_id, currency, currency_factor, year(month_start)
                           ORDER BY month_start))::BIGINT
           AS year_to_date
FROM months
