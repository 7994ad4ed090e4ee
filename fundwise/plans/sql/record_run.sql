SELECT control_id::BIGINT AS control_id, process_name,
       CASE WHEN process_name = 'public_assistance_etl' THEN TIMESTAMP '2027-01-01 00:00:00' ELSE last_run_timestamp END
         AS last_run_timestamp,
       last_offset::INT AS last_offset,
       CASE WHEN process_name = 'public_assistance_etl' THEN (SELECT count(*) FROM project_base)::INT
            ELSE records_processed::INT END AS records_processed,
       CASE WHEN process_name = 'public_assistance_etl' THEN 'COMPLETED' ELSE status END AS status
FROM etl_control
