-- A text with a hole is what stands before and after one character, or before and after a point between two.
WITH accounts AS (SELECT id_user, fk_company_id, lower(trim(ds_email, ' ')) AS email FROM users),
unknown AS (
    SELECT lower(trim(ds_driver_invitation_code, ' ')) AS code, count(*) AS application_count
    FROM applications
    GROUP BY code
    HAVING contains(code, '@') AND code NOT IN (SELECT email FROM accounts WHERE email IS NOT NULL)
),
known AS (SELECT email, min(id_user) AS godfather_id FROM accounts WHERE fk_company_id <> -1 GROUP BY email),
holes AS (
    SELECT word, left(word, cut) AS head, substring(word, cut + width + 1) AS tail
    FROM (SELECT word, unnest(range(length(word) + 1)) AS cut
          FROM (SELECT code AS word FROM unknown UNION ALL SELECT email FROM known)),
         (VALUES (0), (1)) widths(width)
)
SELECT DISTINCT code AS invitation_code, email AS suggested_email, godfather_id, application_count
FROM (unknown JOIN holes ON word = code) typed
JOIN (known JOIN holes ON word = email) meant USING (head, tail)
