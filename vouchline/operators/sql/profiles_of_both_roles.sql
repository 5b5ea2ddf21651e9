SELECT profile_role, external_id,
       string_agg(COLUMNS(* EXCLUDE (profile_role, external_id, position)), ', ' ORDER BY position)
FROM $profile_entries
GROUP BY profile_role, external_id
