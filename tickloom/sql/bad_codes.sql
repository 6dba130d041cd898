-- Delivered codes that aren't 16-bit whole numbers.
SELECT *, if(value BETWEEN -32768 AND 32767, 'fraction', 'range') AS reason
FROM (SELECT 'stock_events' AS source, event AS part, seq, batch,
             unnest(['distcd', 'dlstcd']) AS column_name, unnest([distcd, dlstcd]) AS value
      FROM delivered_events
      UNION ALL
      SELECT 'stock_names', NULL, seq, batch,
             unnest(['exchcd', 'shrcd', 'siccd']), unnest([exchcd, shrcd, siccd])
      FROM delivered_names
      UNION ALL
      SELECT 'fundamentals', freq, seq, batch,
             unnest(['fyear', 'fyearq', 'fqtr']), unnest([fyear, fyearq, fqtr])
      FROM delivered_statements)
WHERE value NOT BETWEEN -32768 AND 32767 OR value <> floor(value)
