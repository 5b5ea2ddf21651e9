WITH candidates AS (SELECT * FROM $candidates_of_any_date WHERE days_ago BETWEEN 1 AND 4)
SELECT * FROM $best_candidates
