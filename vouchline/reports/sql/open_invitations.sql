WITH matches AS (
    SELECT d.sk_driver AS fk_driver_id,
           d.id_driver AS applicant_id,
           lower(trim(own.ds_email, ' ')) AS applicant_email,
           d.ds_name || ' ' || d.ds_surname AS applicant_fullname,
           lower(trim(a.ds_driver_invitation_code, ' ')) AS applicant_code,
           named.id_user AS godfather_id,
           named.ds_name || ' ' || named.ds_surname AS godfather_fullname
    FROM drivers d
    JOIN applications a ON a.sk_applicantdetail = d.fk_applicant_id
    JOIN users own ON own.id_user = d.id_driver
    JOIN users named ON lower(trim(named.ds_email, ' ')) = lower(trim(a.ds_driver_invitation_code, ' '))
    WHERE named.fk_company_id <> -1 AND d.id_driver NOT IN (SELECT applicant_id FROM participants)
)
SELECT *
FROM matches
WHERE applicant_code <> applicant_email
QUALIFY row_number() OVER (PARTITION BY fk_driver_id ORDER BY godfather_id, applicant_email, godfather_fullname) = 1
