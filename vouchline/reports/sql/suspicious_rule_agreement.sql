WITH flagged AS (
    SELECT region_id, bool_or(is_alerted) AS alerted, bool_or(is_strange) AS strange
    FROM $described_trips
    WHERE is_completed AND region_id IS NOT NULL
    GROUP BY region_id, sk_journey
)
SELECT region_id, count(*) AS completed_trips,
       count(*) FILTER (alerted AND strange) AS both_rules,
       count(*) FILTER (alerted AND NOT strange) AS alerts_only,
       count(*) FILTER (strange AND NOT alerted) AS pricing_only,
       count(*) FILTER (NOT alerted AND NOT strange) AS neither_rule,
       both_rules / nullif(both_rules + alerts_only + pricing_only, 0) AS agreement
FROM flagged
GROUP BY region_id
