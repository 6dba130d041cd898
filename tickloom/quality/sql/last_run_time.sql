SELECT dataset, max(timestamp)::TIMESTAMP AS last_run,
       (max(timestamp) FILTER (status = 'success'))::TIMESTAMP AS last_success
FROM run_log GROUP BY dataset
