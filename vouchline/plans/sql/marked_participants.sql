WITH marks AS (
    SELECT applicant_id, first(referral_bonus_id ORDER BY type <> 'applicant', referral_bonus_id) AS mark
    FROM $owed_legs
    WHERE reject_reason IS NULL
    GROUP BY applicant_id
)
SELECT p.* REPLACE (
    coalesce(mark, bonus_request_id) AS bonus_request_id,
    if(mark IS NULL, updated_at_utc, (SELECT as_of FROM run)) AS updated_at_utc
)
FROM participants p LEFT JOIN marks ON marks.applicant_id = p.applicant_id
