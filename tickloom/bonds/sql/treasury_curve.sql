WITH asked AS (
    SELECT caldt, unnest([0.25, 2, 5, 10, 30]::DOUBLE[]) AS tenor FROM (SELECT DISTINCT caldt FROM curve_points)
)
SELECT a.caldt, tenor,
       CASE WHEN lo.term < hi.term THEN lo.rate + (hi.rate - lo.rate) * (tenor - lo.term) / (hi.term - lo.term)
            ELSE coalesce(lo.rate, hi.rate) END AS rate,
       lo.term IS NULL OR hi.term IS NULL AS extrapolated
FROM asked a
ASOF LEFT JOIN curve_points lo ON lo.caldt = a.caldt AND tenor >= lo.term
ASOF LEFT JOIN curve_points hi ON hi.caldt = a.caldt AND tenor <= hi.term
