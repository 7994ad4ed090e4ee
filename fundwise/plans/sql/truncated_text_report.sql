WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
), t AS (
SELECT 'incident_type' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'incidentType')) > 100)::BIGINT AS values_cut,
       max(length((rec ->> 'incidentType')))::INT AS max_length
FROM e
UNION ALL
SELECT 'pw_number' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'pwNumber')) > 50)::BIGINT AS values_cut,
       max(length((rec ->> 'pwNumber')))::INT AS max_length
FROM e
UNION ALL
SELECT 'application_title' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'applicationTitle')) > 500)::BIGINT AS values_cut,
       max(length((rec ->> 'applicationTitle')))::INT AS max_length
FROM e
UNION ALL
SELECT 'applicant_id' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'applicantId')) > 50)::BIGINT AS values_cut,
       max(length((rec ->> 'applicantId')))::INT AS max_length
FROM e
UNION ALL
SELECT 'damage_category_code' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'damageCategoryCode')) > 10)::BIGINT AS values_cut,
       max(length((rec ->> 'damageCategoryCode')))::INT AS max_length
FROM e
UNION ALL
SELECT 'damage_category_descrip' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'damageCategoryDescrip')) > 255)::BIGINT AS values_cut,
       max(length((rec ->> 'damageCategoryDescrip')))::INT AS max_length
FROM e
UNION ALL
SELECT 'project_status' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'projectStatus')) > 50)::BIGINT AS values_cut,
       max(length((rec ->> 'projectStatus')))::INT AS max_length
FROM e
UNION ALL
SELECT 'project_process_step' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'projectProcessStep')) > 100)::BIGINT AS values_cut,
       max(length((rec ->> 'projectProcessStep')))::INT AS max_length
FROM e
UNION ALL
SELECT 'project_size' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'projectSize')) > 50)::BIGINT AS values_cut,
       max(length((rec ->> 'projectSize')))::INT AS max_length
FROM e
UNION ALL
SELECT 'county' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'county')) > 100)::BIGINT AS values_cut,
       max(length((rec ->> 'county')))::INT AS max_length
FROM e
UNION ALL
SELECT 'county_code' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'countyCode')) > 10)::BIGINT AS values_cut,
       max(length((rec ->> 'countyCode')))::INT AS max_length
FROM e
UNION ALL
SELECT 'state_abbreviation' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'stateAbbreviation')) > 10)::BIGINT AS values_cut,
       max(length((rec ->> 'stateAbbreviation')))::INT AS max_length
FROM e
UNION ALL
SELECT 'state_number_code' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'stateNumberCode')) > 10)::BIGINT AS values_cut,
       max(length((rec ->> 'stateNumberCode')))::INT AS max_length
FROM e
UNION ALL
SELECT 'gm_project_id' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'gmProjectId')) > 50)::BIGINT AS values_cut,
       max(length((rec ->> 'gmProjectId')))::INT AS max_length
FROM e
UNION ALL
SELECT 'gm_applicant_id' AS column_name,
       count(*) FILTER (WHERE length((rec ->> 'gmApplicantId')) > 50)::BIGINT AS values_cut,
       max(length((rec ->> 'gmApplicantId')))::INT AS max_length
FROM e
)
SELECT * FROM t WHERE values_cut > 0
