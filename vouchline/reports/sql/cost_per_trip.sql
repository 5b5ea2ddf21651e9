WITH spending AS (
    SELECT region_id, currency, currency_factor, coalesce(sum(amount), 0)::BIGINT AS spent
    FROM bonus_requests
    WHERE category = 'referral'
    GROUP BY ALL
),
yields AS (
    SELECT first_do_region_id AS region_id, count(DISTINCT p.applicant_id) AS people,
           count(DISTINCT sk_journey) AS rides
    FROM participants p LEFT JOIN $described_trips t ON t.applicant_id = p.applicant_id AND t.is_completed
    GROUP BY first_do_region_id
)
SELECT spending.*, coalesce(people, 0) AS recruits, coalesce(rides, 0) AS completed_trips,
       spent / people AS spent_per_recruit, spent / nullif(rides, 0) AS spent_per_trip
FROM spending LEFT JOIN yields USING (region_id)
