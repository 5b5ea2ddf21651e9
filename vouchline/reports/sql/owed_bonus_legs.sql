SELECT * EXCLUDE (enrolled_at, is_kept) FROM $owed_legs
