WITH claims AS MATERIALIZED (
    SELECT * FROM $recounted_participants
    WHERE valid_trips >= conditions_required_do
      AND (state IN ('expired', 'clear', 'obsolete') OR state = 'achieved' AND bonus_request_id IS NOT NULL)
),
legs AS (
    WITH participants AS (SELECT * REPLACE ('achieved' AS state, NULL AS bonus_request_id) FROM claims)
    SELECT * FROM $new_legs
)
SELECT referral_bonus_id, region_id, driver_id, amount, l.currency, l.currency_factor, amount_dated_at,
       max(valid_trips) AS valid_trips,
       CASE WHEN bool_or(bonus_request_id IS NOT NULL) THEN 'lost_leg'
            WHEN bool_or(do_num >= conditions_required_do) THEN 'aged_out'
            ELSE 'undercounted' END AS cause
FROM legs l
JOIN claims c ON c.applicant_id = l.applicant_id
    AND referral_bonus_id = godfather_id || '_' || c.applicant_id || if(type = 'godfather', '_referrer', '_referred')
GROUP BY ALL
