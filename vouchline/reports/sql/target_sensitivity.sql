WITH applicants AS (
    SELECT applicant_id, first_do_region_id AS region_id, first_do_local_dttm
    FROM participants
    WHERE first_do_local_dttm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY first_do_local_dttm, first_do_region_id) = 1
),
trials AS (
    SELECT *, first_do_local_dttm + to_days(7 * week_limit + 1) AS deadline
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS week_limit FROM applicants)
    WHERE deadline < (SELECT as_of::DATE - 1 FROM run)
),
counted AS (
    SELECT region_id, week_limit, count(*) FILTER (local_start < deadline) AS trips_in_time
    FROM trials LEFT JOIN $valid_trips USING (applicant_id)
    GROUP BY applicant_id, region_id, week_limit
)
SELECT region_id, week_limit, trip_target, count(*) AS applicants,
       count(*) FILTER (trips_in_time >= trip_target) AS achievers
FROM (SELECT *, unnest([5, 10, 15, 20, 30]) AS trip_target FROM counted)
GROUP BY ALL
