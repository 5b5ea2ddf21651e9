SELECT * EXCLUDE (enrolled_at, reject_reason, is_kept)
FROM $owed_legs
WHERE is_kept AND referral_bonus_id NOT IN (SELECT referral_bonus_id FROM bonus_requests)
