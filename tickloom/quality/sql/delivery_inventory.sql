SELECT 'bond_issues' AS source, count(*) AS row_count, count(DISTINCT batch) AS batches,
       max(batch) AS last_batch, max(seq) AS last_seq
FROM bond_issues
UNION ALL SELECT 'bond_trades', count(*), count(DISTINCT batch), max(batch), max(seq) FROM bond_trades
UNION ALL SELECT 'fundamentals', count(*), count(DISTINCT batch), max(batch), max(seq) FROM fundamentals
UNION ALL SELECT 'index_spells', count(*), count(DISTINCT batch), max(batch), max(seq) FROM index_spells
UNION ALL SELECT 'option_quotes', count(*), count(DISTINCT batch), max(batch), max(seq) FROM option_quotes
UNION ALL SELECT 'series_pages', count(*), count(DISTINCT batch), max(batch), max(seq) FROM series_pages
UNION ALL SELECT 'stock_days', count(*), count(DISTINCT batch), max(batch), max(seq) FROM stock_days
UNION ALL SELECT 'stock_events', count(*), count(DISTINCT batch), max(batch), max(seq) FROM stock_events
UNION ALL SELECT 'stock_names', count(*), count(DISTINCT batch), max(batch), max(seq) FROM stock_names
UNION ALL SELECT 'treasury_days', count(*), count(DISTINCT batch), max(batch), max(seq) FROM treasury_days
