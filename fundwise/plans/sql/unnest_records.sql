WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
)
SELECT page_id, pos::INT AS pos,
       rec ->> 'disasterNumber' AS disaster_number,
       rec ->> 'declarationDate' AS declaration_date,
       rec ->> 'incidentType' AS incident_type,
       rec ->> 'pwNumber' AS pw_number,
       rec ->> 'applicationTitle' AS application_title,
       rec ->> 'applicantId' AS applicant_id,
       rec ->> 'damageCategoryCode' AS damage_category_code,
       rec ->> 'damageCategoryDescrip' AS damage_category_descrip,
       rec ->> 'projectStatus' AS project_status,
       rec ->> 'projectProcessStep' AS project_process_step,
       rec ->> 'projectSize' AS project_size,
       rec ->> 'county' AS county,
       rec ->> 'countyCode' AS county_code,
       rec ->> 'stateAbbreviation' AS state_abbreviation,
       rec ->> 'stateNumberCode' AS state_number_code,
       rec ->> 'projectAmount' AS project_amount,
       rec ->> 'federalShareObligated' AS federal_share_obligated,
       rec ->> 'totalObligated' AS total_obligated,
       rec ->> 'lastObligationDate' AS last_obligation_date,
       rec ->> 'firstObligationDate' AS first_obligation_date,
       rec ->> 'mitigationAmount' AS mitigation_amount,
       rec ->> 'gmProjectId' AS gm_project_id,
       rec ->> 'gmApplicantId' AS gm_applicant_id,
       rec ->> 'lastRefresh' AS last_refresh,
       rec ->> 'hash' AS hash_value,
       list_sort(list_filter(json_keys(rec), lambda k: NOT list_contains(['disasterNumber', 'declarationDate', 'incidentType', 'pwNumber', 'applicationTitle', 'applicantId', 'damageCategoryCode', 'damageCategoryDescrip', 'projectStatus', 'projectProcessStep', 'projectSize', 'county', 'countyCode', 'stateAbbreviation', 'stateNumberCode', 'projectAmount', 'federalShareObligated', 'totalObligated', 'lastObligationDate', 'firstObligationDate', 'mitigationAmount', 'gmProjectId', 'gmApplicantId', 'lastRefresh', 'hash'], k))) AS extra_fields
FROM e
