SELECT ticker, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(*) - count(open) AS missing_open, count(*) - count(high) AS missing_high,
       count(*) - count(low) AS missing_low, count(*) - count(prc) AS missing_close,
       count(*) - count(vol) AS missing_volume
FROM current_days GROUP BY ticker
