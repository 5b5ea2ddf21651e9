SELECT applicant_id, godfather_id, region_id, dt_start_local_at AS first_trip_date,
       tm_loaded_utc_at > (dt_start_local_at + 4) + (SELECT as_of::TIME FROM run) AS arrived_late
FROM $candidates_of_any_date
WHERE days_ago > 4 AND NOT already_enrolled AND applicant_id NOT IN (SELECT applicant_id FROM $new_participants)
QUALIFY row_number() OVER (PARTITION BY applicant_id
                    ORDER BY dt_start_local_at, godfather_id, region_id, tm_loaded_utc_at) = 1
