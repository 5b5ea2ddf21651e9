SELECT 'v1' AS variant, * FROM region_config whole_row
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY created_at DESC NULLS FIRST, whole_row) = 1
UNION ALL
SELECT 'v2', * FROM region_config
QUALIFY created_at = max(created_at) OVER (PARTITION BY region_id)
