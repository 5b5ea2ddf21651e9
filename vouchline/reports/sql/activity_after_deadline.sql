WITH ended AS (
    SELECT applicant_id, first_do_region_id AS region_id, dateline_dttm::DATE AS last_day,
           count(bonus_request_id) OVER (PARTITION BY applicant_id) > 0 AS paid
    FROM participants
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY dateline_dttm DESC NULLS LAST, first_do_region_id) = 1
),
counted AS (
    SELECT e.region_id, paid,
           count(DISTINCT sk_journey) FILTER (is_completed AND last_day - dt_start_local_at BETWEEN 1 AND 7) AS earlier,
           count(DISTINCT sk_journey) FILTER (is_completed AND dt_start_local_at - last_day BETWEEN 1 AND 7) AS later
    FROM ended e LEFT JOIN $described_trips t ON t.applicant_id = e.applicant_id
    WHERE last_day <= (SELECT as_of::DATE - 8 FROM run)
    GROUP BY e.applicant_id, e.region_id, paid
)
SELECT region_id, paid, count(*) AS applicants, sum(earlier)::BIGINT AS trips_before, sum(later)::BIGINT AS trips_after,
       count(*) FILTER (earlier > 0 AND later = 0) AS quitters
FROM counted
GROUP BY region_id, paid
