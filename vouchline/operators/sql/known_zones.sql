-- The IANA zone names. DuckDB also lists some three-letter abbreviations and SystemV zones.
SELECT name AS zone
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND (length(name) <> 3
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET'))
