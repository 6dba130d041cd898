SELECT ticker, dataset, error_message FROM run_log WHERE status = 'failed'
