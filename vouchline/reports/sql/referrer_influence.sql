WITH RECURSIVE people AS (SELECT applicant_id AS person_id FROM participants
                          UNION SELECT godfather_id FROM participants),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY applicant_id) AS fan_out
    FROM (SELECT DISTINCT applicant_id, godfather_id FROM participants WHERE applicant_id <> godfather_id)
),
scores(iteration, person_id, influence) AS (
    SELECT 0, person_id, 1 / count(*) OVER () FROM people
    UNION ALL
    SELECT s.iteration + 1, s.person_id,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(received, 0)
               + sum(if(s.person_id IN (SELECT applicant_id FROM edges), 0, s.influence)) OVER () / count(*) OVER ()
           )
    FROM scores s
    LEFT JOIN (
        SELECT godfather_id, sum(influence / fan_out) AS received
        FROM edges JOIN scores ON person_id = applicant_id
        GROUP BY godfather_id
    ) ON godfather_id = s.person_id
    WHERE s.iteration < 20
)
SELECT person_id, (SELECT count(*) FROM edges WHERE godfather_id = person_id) AS recruits, influence
FROM scores
WHERE iteration = 20
