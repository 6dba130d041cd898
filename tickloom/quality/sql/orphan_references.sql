WITH used AS (
    SELECT 'bond_trades' AS source, cusip_id AS id FROM bond_trades ANTI JOIN bond_issues ON cusip_id = cusip
    UNION ALL
    SELECT 'series_pages', series_code FROM series_pages ANTI JOIN series_catalog USING (series_code)
    UNION ALL
    SELECT 'series_catalog', series_code FROM series_catalog ANTI JOIN series_pages USING (series_code)
    UNION ALL
    SELECT 'stock_days', permno::VARCHAR FROM stock_days ANTI JOIN stock_names USING (permno)
    UNION ALL
    SELECT 'index_spells', permno::VARCHAR FROM index_spells ANTI JOIN stock_days USING (permno)
)
SELECT source, id, count(*) AS row_count FROM used WHERE id IS NOT NULL GROUP BY source, id
