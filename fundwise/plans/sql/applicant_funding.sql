SELECT applicant_id,
       count(*)::BIGINT AS projects,
       count(DISTINCT disaster_number)::BIGINT AS disasters,
       count(DISTINCT state_abbreviation)::BIGINT AS states,
       sum(project_amount)::DECIMAL(28,2) AS total_funding,
       min(first_obligation_date) AS first_obligation,
       max(last_obligation_date) AS last_obligation
FROM project_base
WHERE applicant_id IS NOT NULL
GROUP BY applicant_id
