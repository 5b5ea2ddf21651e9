SELECT p.*, leg.*, godfather_id || '_' || applicant_id || leg.suffix AS referral_bonus_id
FROM participants p, LATERAL (
    VALUES ('godfather', '_referrer', 'referido', p.godfather_id, p.conditions_amount_granted_godfather),
           ('applicant', '_referred', 'referente', p.applicant_id, p.conditions_amount_granted_applicant)
) leg(type, suffix, word, driver_id, amount)
WHERE leg.amount > 0
