SELECT applicant_id, godfather_id, state, bonus_request_id, updated_at_utc FROM $marked_participants
