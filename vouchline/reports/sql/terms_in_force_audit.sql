WITH numbered AS (
    SELECT row_number() OVER () AS row_no, p.*, z.zone
    FROM participants p LEFT JOIN $known_zones z ON z.zone = p.timezone
),
matched AS (
    SELECT applicant_id, godfather_id, first_do_region_id, first_do_local_dttm,
           CASE WHEN c.created_at IS NULL THEN 'no_terms'
                WHEN required_do_num IS DISTINCT FROM conditions_required_do
                  OR week_num_limit IS DISTINCT FROM conditions_week_num
                  OR amount_granted_godfather IS DISTINCT FROM conditions_amount_granted_godfather
                  OR amount_granted_applicant IS DISTINCT FROM conditions_amount_granted_applicant THEN 'different'
           END AS finding,
           c.created_at AS terms_created_at,
           required_do_num, week_num_limit, amount_granted_godfather, amount_granted_applicant
    FROM numbered p
    LEFT JOIN region_config c
      ON c.region_id = p.first_do_region_id AND timezone(p.zone, timezone('UTC', c.created_at)) <= p.first_do_local_dttm
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY c.created_at DESC, c) = 1
)
SELECT * FROM matched WHERE finding IS NOT NULL
