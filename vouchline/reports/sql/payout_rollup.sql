WITH dated AS (SELECT *, date_trunc('month', amount_dated_at)::DATE AS month FROM bonus_requests)
SELECT level.grain, currency, level.region_id, level.month_start,
       count(*) AS requests,
       count(DISTINCT driver_id) AS payees,
       coalesce(sum(amount), 0)::BIGINT AS total_minor,
       coalesce(sum(amount / currency_factor) FILTER (currency_factor > 0), 0) AS total_major
FROM dated, LATERAL (
    VALUES ('month', dated.region_id, dated.month), ('region', dated.region_id, NULL), ('currency', NULL, NULL)
) level(grain, region_id, month_start)
GROUP BY ALL
