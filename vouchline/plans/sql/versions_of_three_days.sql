-- The given participants as version 0, and the whole table after each of the last three days.
WITH all_trips AS MATERIALIZED (FROM trips),
last_run AS MATERIALIZED (FROM run),
first_day AS MATERIALIZED (
    WITH run AS (SELECT as_of - INTERVAL 2 DAY AS as_of, version FROM last_run),
    trips AS (FROM all_trips WHERE tm_loaded_utc_at <= (SELECT as_of FROM run))
    SELECT * FROM $participants_after_day
),
second_day AS MATERIALIZED (
    WITH run AS (SELECT as_of - INTERVAL 1 DAY AS as_of, version FROM last_run),
    trips AS (FROM all_trips WHERE tm_loaded_utc_at <= (SELECT as_of FROM run)),
    participants AS (FROM first_day)
    SELECT * FROM $participants_after_day
),
third_day AS (
    WITH trips AS (FROM all_trips WHERE tm_loaded_utc_at <= (SELECT as_of FROM run)),
    participants AS (FROM second_day)
    SELECT * FROM $participants_after_day
)
SELECT *, 0 AS version_no FROM participants
UNION ALL SELECT *, 1 FROM first_day
UNION ALL SELECT *, 2 FROM second_day
UNION ALL SELECT *, 3 FROM third_day
