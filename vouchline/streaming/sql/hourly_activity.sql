SELECT region_id, date_trunc('hour', tm_start_utc_at) AS hour_start,
       count(*) AS trip_rows,
       count(*) FILTER (is_completed) AS completed_rows,
       count(*) FILTER (is_completed AND is_alerted) AS alerted_rows
FROM $described_trips
WHERE region_id IS NOT NULL AND tm_loaded_utc_at <= tm_start_utc_at + INTERVAL 48 HOUR
GROUP BY ALL
