WITH counted AS (
    SELECT godfather_id,
           count(DISTINCT p.applicant_id) AS recruits,
           count(DISTINCT sk_journey) AS completed_trips,
           count(DISTINCT sk_journey) FILTER (is_strange) AS strange_trips
    FROM participants p LEFT JOIN $described_trips t ON t.applicant_id = p.applicant_id AND t.is_completed
    GROUP BY godfather_id
),
compared AS (SELECT *, sum(strange_trips) OVER () / nullif(sum(completed_trips) OVER (), 0) AS p FROM counted)
SELECT * EXCLUDE p,
       strange_trips / nullif(completed_trips, 0) AS strange_share,
       (strange_trips - completed_trips * p) / nullif(sqrt(completed_trips * p * (1 - p)), 0) AS z_score,
       coalesce(recruits >= 2 AND z_score > 3, false) AS flagged
FROM compared
