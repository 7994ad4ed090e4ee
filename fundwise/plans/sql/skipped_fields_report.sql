WITH p AS (
  SELECT page_id, any_value(body) AS body FROM pa_pages GROUP BY page_id
), r AS (
  SELECT page_id, CAST(json_extract(body, '$.PublicAssistanceFundedProjectsDetails') AS JSON[]) AS recs FROM p
), e AS (
  SELECT unnest(recs) AS rec FROM r
), f AS (
  SELECT unnest(json_keys(rec)) AS field_name FROM e
)
SELECT field_name, count(*)::BIGINT AS records
FROM f
WHERE field_name NOT IN ('disasterNumber', 'declarationDate', 'incidentType', 'pwNumber', 'applicationTitle',
  'applicantId', 'damageCategoryCode', 'damageCategoryDescrip', 'projectStatus', 'projectProcessStep',
  'projectSize', 'county', 'countyCode', 'stateAbbreviation', 'stateNumberCode', 'projectAmount',
  'federalShareObligated', 'totalObligated', 'lastObligationDate', 'firstObligationDate', 'mitigationAmount',
  'gmProjectId', 'gmApplicantId', 'lastRefresh', 'hash')
GROUP BY field_name
