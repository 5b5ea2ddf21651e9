WITH RECURSIVE emails AS (SELECT DISTINCT id_user, nullif(lower(trim(ds_email, ' ')), '') AS email FROM users),
links AS (
    SELECT DISTINCT a.id_user, b.id_user AS linked_id
    FROM emails a JOIN emails b USING (email) WHERE a.id_user <> b.id_user
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.id_user, l.linked_id FROM reachable r JOIN links l ON l.id_user = r.linked_id
)
SELECT id_user, min(linked_id) AS group_id, count(DISTINCT linked_id) AS group_size,
       count(applicant_id) > 0 AS referred_within_group
FROM reachable LEFT JOIN participants ON applicant_id = id_user AND godfather_id = linked_id
GROUP BY id_user
