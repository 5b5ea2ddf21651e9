WITH checked AS (
    SELECT applicant_id,
           count(*) OVER (PARTITION BY applicant_id) > 1 AS repeated_applicant,
           state NOT IN ('on_time', 'achieved', 'expired', 'clear', 'obsolete') AS unknown_state,
           z.zone IS NULL AS bad_zone,
           conditions_week_num IS NULL OR conditions_required_do IS NULL
               OR conditions_amount_granted_godfather IS NULL OR conditions_amount_granted_applicant IS NULL
               OR currency IS NULL OR currency_factor IS NULL OR tax_code IS NULL AS missing_terms,
           dateline_dttm IS NULL AS missing_deadline,
           dateline_dttm <> first_do_local_dttm + to_days(7 * conditions_week_num + 1) AS wrong_deadline,
           least(do_num, do_strange_num) < 0 AS negative_count,
           godfather_id = applicant_id OR applicant_code = applicant_email AS self_referral
    FROM participants p LEFT JOIN $known_zones z ON z.zone = p.timezone
)
SELECT applicant_id, rule_name, count(*) AS bad_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE applicant_id) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
GROUP BY applicant_id, rule_name
