WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE disaster_number IS NULL) AS disaster_number,
    count(*) FILTER (WHERE declaration_date IS NULL) AS declaration_date,
    count(*) FILTER (WHERE incident_type IS NULL) AS incident_type,
    count(*) FILTER (WHERE pw_number IS NULL) AS pw_number,
    count(*) FILTER (WHERE application_title IS NULL) AS application_title,
    count(*) FILTER (WHERE applicant_id IS NULL) AS applicant_id,
    count(*) FILTER (WHERE damage_category_code IS NULL) AS damage_category_code,
    count(*) FILTER (WHERE damage_category_descrip IS NULL) AS damage_category_descrip,
    count(*) FILTER (WHERE project_status IS NULL) AS project_status,
    count(*) FILTER (WHERE project_process_step IS NULL) AS project_process_step,
    count(*) FILTER (WHERE project_size IS NULL) AS project_size,
    count(*) FILTER (WHERE county IS NULL) AS county,
    count(*) FILTER (WHERE county_code IS NULL) AS county_code,
    count(*) FILTER (WHERE state_abbreviation IS NULL) AS state_abbreviation,
    count(*) FILTER (WHERE state_number_code IS NULL) AS state_number_code,
    count(*) FILTER (WHERE project_amount IS NULL) AS project_amount,
    count(*) FILTER (WHERE federal_share_obligated IS NULL) AS federal_share_obligated,
    count(*) FILTER (WHERE total_obligated IS NULL) AS total_obligated,
    count(*) FILTER (WHERE last_obligation_date IS NULL) AS last_obligation_date,
    count(*) FILTER (WHERE first_obligation_date IS NULL) AS first_obligation_date,
    count(*) FILTER (WHERE mitigation_amount IS NULL) AS mitigation_amount,
    count(*) FILTER (WHERE gm_project_id IS NULL) AS gm_project_id,
    count(*) FILTER (WHERE gm_applicant_id IS NULL) AS gm_applicant_id,
    count(*) FILTER (WHERE last_refresh IS NULL) AS last_refresh,
    count(*) FILTER (WHERE hash_value IS NULL) AS hash_value,
    count(*) FILTER (WHERE created_at IS NULL) AS created_at,
    count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
  FROM project_base
)
SELECT column_name, n::BIGINT AS rows, nulls::BIGINT AS nulls,
       CASE WHEN n > 0 THEN nulls::DOUBLE / n END AS null_share
FROM c UNPIVOT (nulls FOR column_name IN (
  disaster_number, declaration_date, incident_type, pw_number, application_title, applicant_id,
  damage_category_code, damage_category_descrip, project_status, project_process_step, project_size,
  county, county_code, state_abbreviation, state_number_code, project_amount, federal_share_obligated,
  total_obligated, last_obligation_date, first_obligation_date, mitigation_amount, gm_project_id,
  gm_applicant_id, last_refresh, hash_value, created_at, updated_at))
