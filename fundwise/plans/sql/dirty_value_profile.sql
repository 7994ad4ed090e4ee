WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT page_id, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM r
)
SELECT 'disaster_number' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.disasterNumber'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.disasterNumber') AND (rec ->> 'disasterNumber') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'disasterNumber') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'declaration_date' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.declarationDate'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.declarationDate') AND (rec ->> 'declarationDate') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'declarationDate') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'declarationDate') IS NOT NULL AND (rec ->> 'declarationDate') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'declarationDate'), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?') OR TRY_CAST((rec ->> 'declarationDate') AS TIMESTAMPTZ) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'incident_type' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.incidentType'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.incidentType') AND (rec ->> 'incidentType') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'incidentType') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'pw_number' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.pwNumber'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.pwNumber') AND (rec ->> 'pwNumber') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'pwNumber') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'application_title' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.applicationTitle'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.applicationTitle') AND (rec ->> 'applicationTitle') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'applicationTitle') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'applicant_id' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.applicantId'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.applicantId') AND (rec ->> 'applicantId') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'applicantId') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'damage_category_code' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.damageCategoryCode'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.damageCategoryCode') AND (rec ->> 'damageCategoryCode') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'damageCategoryCode') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'damage_category_descrip' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.damageCategoryDescrip'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.damageCategoryDescrip') AND (rec ->> 'damageCategoryDescrip') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'damageCategoryDescrip') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'project_status' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.projectStatus'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.projectStatus') AND (rec ->> 'projectStatus') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'projectStatus') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'project_process_step' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.projectProcessStep'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.projectProcessStep') AND (rec ->> 'projectProcessStep') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'projectProcessStep') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'project_size' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.projectSize'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.projectSize') AND (rec ->> 'projectSize') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'projectSize') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'county' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.county'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.county') AND (rec ->> 'county') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'county') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'county_code' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.countyCode'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.countyCode') AND (rec ->> 'countyCode') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'countyCode') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'state_abbreviation' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.stateAbbreviation'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.stateAbbreviation') AND (rec ->> 'stateAbbreviation') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'stateAbbreviation') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'state_number_code' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.stateNumberCode'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.stateNumberCode') AND (rec ->> 'stateNumberCode') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'stateNumberCode') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'project_amount' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.projectAmount'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.projectAmount') AND (rec ->> 'projectAmount') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'projectAmount') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'projectAmount') IS NOT NULL AND (rec ->> 'projectAmount') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'projectAmount'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') OR TRY_CAST(trim(rec ->> 'projectAmount') AS DECIMAL(18,2)) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'federal_share_obligated' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.federalShareObligated'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.federalShareObligated') AND (rec ->> 'federalShareObligated') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'federalShareObligated') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'federalShareObligated') IS NOT NULL AND (rec ->> 'federalShareObligated') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'federalShareObligated'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') OR TRY_CAST(trim(rec ->> 'federalShareObligated') AS DECIMAL(18,2)) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'total_obligated' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.totalObligated'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.totalObligated') AND (rec ->> 'totalObligated') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'totalObligated') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'totalObligated') IS NOT NULL AND (rec ->> 'totalObligated') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'totalObligated'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') OR TRY_CAST(trim(rec ->> 'totalObligated') AS DECIMAL(18,2)) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'last_obligation_date' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.lastObligationDate'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.lastObligationDate') AND (rec ->> 'lastObligationDate') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'lastObligationDate') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'lastObligationDate') IS NOT NULL AND (rec ->> 'lastObligationDate') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'lastObligationDate'), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?') OR TRY_CAST((rec ->> 'lastObligationDate') AS TIMESTAMPTZ) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'first_obligation_date' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.firstObligationDate'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.firstObligationDate') AND (rec ->> 'firstObligationDate') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'firstObligationDate') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'firstObligationDate') IS NOT NULL AND (rec ->> 'firstObligationDate') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'firstObligationDate'), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?') OR TRY_CAST((rec ->> 'firstObligationDate') AS TIMESTAMPTZ) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'mitigation_amount' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.mitigationAmount'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.mitigationAmount') AND (rec ->> 'mitigationAmount') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'mitigationAmount') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'mitigationAmount') IS NOT NULL AND (rec ->> 'mitigationAmount') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'mitigationAmount'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') OR TRY_CAST(trim(rec ->> 'mitigationAmount') AS DECIMAL(18,2)) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'gm_project_id' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.gmProjectId'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.gmProjectId') AND (rec ->> 'gmProjectId') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'gmProjectId') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'gm_applicant_id' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.gmApplicantId'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.gmApplicantId') AND (rec ->> 'gmApplicantId') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'gmApplicantId') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'last_refresh' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.lastRefresh'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.lastRefresh') AND (rec ->> 'lastRefresh') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'lastRefresh') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (count(*) FILTER (WHERE (rec ->> 'lastRefresh') IS NOT NULL AND (rec ->> 'lastRefresh') NOT IN ('NaT', 'nan', 'None', '') AND (NOT regexp_full_match((rec ->> 'lastRefresh'), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?') OR TRY_CAST((rec ->> 'lastRefresh') AS TIMESTAMPTZ) IS NULL)))::BIGINT AS unparseable
FROM e
UNION ALL
SELECT 'hash_value' AS column_name,
       count(*) FILTER (WHERE NOT json_exists(rec, '$.hash'))::BIGINT AS absent,
       count(*) FILTER (WHERE json_exists(rec, '$.hash') AND (rec ->> 'hash') IS NULL)::BIGINT AS json_null,
       count(*) FILTER (WHERE (rec ->> 'hash') IN ('NaT', 'nan', 'None', ''))::BIGINT AS sentinel,
       (0)::BIGINT AS unparseable
FROM e
