WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY external_id ORDER BY position) - 1) // 20 + 1 AS page_no
    FROM $profile_entries
    WHERE profile_role = 'referrer'
)
SELECT external_id, page_no,
       string_agg(COLUMNS(* EXCLUDE (profile_role, external_id, position, page_no)), ', ' ORDER BY position)
FROM paged
GROUP BY external_id, page_no
