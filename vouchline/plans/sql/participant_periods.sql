-- Within a run of consecutive versions, a version's number and its rank differ by a constant.
WITH records AS (
    SELECT * EXCLUDE (updated_at_utc, updated_at_local), count(*) AS copies FROM $versions_of_three_days GROUP BY ALL
),
ranked AS (
    SELECT *,
           version_no - row_number() OVER (PARTITION BY struct_update(r, version_no := 0) ORDER BY version_no) AS run_no
    FROM records r
),
periods AS (
    SELECT * EXCLUDE (version_no), min(version_no) AS first_no, max(version_no) AS last_no FROM ranked GROUP BY ALL
)
SELECT periods.* EXCLUDE (run_no, first_no, last_no),
       if(first_no > 0, as_of - to_days(3 - first_no), NULL) AS valid_from,
       if(last_no < 3, as_of - to_days(2 - last_no), NULL) AS valid_to
FROM periods, run
