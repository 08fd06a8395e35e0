SELECT delivery_id, job_name, job_run_id,
       concat('WARNING: Glue job ', job_name, ' has failed in account ', account, ' in region ', region,
              '. The job with ID ', job_run_id, ' for ', job_name, ' in Glue catalog ', catalog_id,
              ' has failed with status ', state, '. Reason: ', error_message,
              '. Please investigate further.') AS message
FROM jobs
WHERE event_type = 'Glue Job State Change' AND state = 'FAILED'
