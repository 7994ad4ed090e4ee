SELECT * FROM project_base
WHERE state_abbreviation = 'TX'
  AND declaration_date >= TIMESTAMP '2005-01-01 00:00:00'
  AND declaration_date < TIMESTAMP '2015-01-01 00:00:00'
