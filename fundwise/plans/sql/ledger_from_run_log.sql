WITH last AS (
  SELECT process_name, started_at, status,
         row_number() OVER (PARTITION BY process_name ORDER BY started_at DESC, run_id DESC) AS rn
  FROM run_log
), l AS (SELECT * FROM last WHERE rn = 1),
top AS (SELECT coalesce(max(control_id), 0) AS top FROM etl_control)
SELECT e.control_id::BIGINT AS control_id, e.process_name,
       CASE WHEN l.process_name IS NOT NULL THEN l.started_at ELSE e.last_run_timestamp END AS last_run_timestamp,
       e.last_offset::INT AS last_offset, e.records_processed::INT AS records_processed,
       CASE WHEN l.process_name IS NOT NULL THEN l.status ELSE e.status END AS status
FROM etl_control e LEFT JOIN l ON l.process_name = e.process_name
UNION ALL
SELECT (top.top + row_number() OVER (ORDER BY l.process_name))::BIGINT, l.process_name, l.started_at, 0, 0, l.status
FROM l, top
WHERE l.process_name NOT IN (SELECT process_name FROM etl_control WHERE process_name IS NOT NULL)
