SELECT dataset, make_timestamp(epoch_us(timestamp))::DATE AS day, count(*) AS entries,
       count(*) FILTER (status = 'failed') AS failures,
       coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
       4 * failures >= entries AS alert
FROM (SELECT DISTINCT * FROM run_log WHERE dataset IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY dataset, day
