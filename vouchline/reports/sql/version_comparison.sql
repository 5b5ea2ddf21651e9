WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM participants),
given_run AS MATERIALIZED (FROM run),
v1 AS (
    WITH participants AS (FROM numbered), run AS (SELECT as_of, 'v1' AS version FROM given_run)
    SELECT * FROM $refreshed_participants
),
v2 AS (
    WITH participants AS (FROM numbered), run AS (SELECT as_of, 'v2' AS version FROM given_run)
    SELECT * FROM $refreshed_participants
)
SELECT p.first_do_region_id AS region_id, p.state AS stored_state, v1.state AS state_v1, v2.state AS state_v2,
       count(*) AS participant_rows,
       count(*) FILTER (v1.do_num <> v2.do_num) AS rows_with_other_count,
       sum(v1.do_num)::BIGINT AS do_num_v1,
       sum(v2.do_num)::BIGINT AS do_num_v2
FROM numbered p JOIN v1 USING (row_no) JOIN v2 USING (row_no)
GROUP BY ALL
