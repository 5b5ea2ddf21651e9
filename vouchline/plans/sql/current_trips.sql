SELECT *, min(tm_loaded_utc_at) OVER (PARTITION BY sk_journey) AS first_loaded_at
FROM trips whole_row
QUALIFY row_number() OVER (PARTITION BY sk_journey ORDER BY tm_loaded_utc_at DESC, whole_row) = 1
