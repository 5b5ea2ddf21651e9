WITH scores AS (
    SELECT first_do_region_id AS region_id, godfather_id,
           count(DISTINCT applicant_id) AS referrals,
           count(DISTINCT applicant_id) FILTER (do_num >= conditions_required_do) AS successes
    FROM participants
    GROUP BY ALL
)
SELECT region_id,
       (row_number() OVER (PARTITION BY region_id
                           ORDER BY successes DESC, referrals DESC, godfather_id))::INTEGER AS place,
       godfather_id, referrals, successes
FROM scores
QUALIFY place <= 10
