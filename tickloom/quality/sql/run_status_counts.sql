SELECT dataset, status, count(*) AS entries, max(timestamp)::TIMESTAMP AS last_time,
       (SELECT max(timestamp)::TIMESTAMP FROM run_log) AS last_run
FROM run_log WHERE dataset IS NOT NULL AND status IS NOT NULL GROUP BY dataset, status
