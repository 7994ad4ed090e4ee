WITH r AS (
  SELECT state_abbreviation, disaster_number, pw_number, project_amount, application_title,
         row_number() OVER (PARTITION BY state_abbreviation
                            ORDER BY project_amount DESC, disaster_number, pw_number) AS rank
  FROM project_base
  WHERE project_amount IS NOT NULL AND state_abbreviation IS NOT NULL
)
SELECT state_abbreviation, rank::INT AS rank, disaster_number, pw_number, project_amount, application_title
FROM r WHERE rank <= 10
