WITH resolved AS (
    SELECT sk_applicantdetail,
           lower(trim(ds_driver_invitation_code, ' ')) AS invitation_code,
           count(u.id_user) AS holders,
           count(DISTINCT u.id_user) FILTER (u.fk_company_id <> -1) AS referrers,
           min(u.id_user) FILTER (u.fk_company_id <> -1) AS first_referrer,
           count(d.id_driver) > 0 AS is_own
    FROM applications a
    LEFT JOIN users u ON lower(trim(u.ds_email, ' ')) = nullif(lower(trim(ds_driver_invitation_code, ' ')), '')
    LEFT JOIN drivers d ON d.fk_applicant_id = a.sk_applicantdetail AND d.id_driver = u.id_user
    GROUP BY ALL
)
SELECT sk_applicantdetail, invitation_code,
       CASE WHEN invitation_code IS NULL OR invitation_code = '' THEN 'no_code'
            WHEN holders = 0 THEN 'unknown'
            WHEN is_own THEN 'self_referral'
            WHEN referrers = 0 THEN 'not_a_driver'
            WHEN referrers > 1 THEN 'ambiguous'
            ELSE 'matched' END AS outcome,
       referrers,
       CASE WHEN outcome IN ('ambiguous', 'matched') THEN first_referrer END AS godfather_id
FROM resolved
