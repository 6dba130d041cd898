-- Government bond quotes with NaN as null.
SELECT seq, batch, kycrspid, caldt,
       CASE WHEN NOT isnan(COLUMNS(['tdyld', 'tdprc', 'tdduratn', 'tdaccint', 'tdbid', 'tdask']))
            THEN COLUMNS(['tdyld', 'tdprc', 'tdduratn', 'tdaccint', 'tdbid', 'tdask']) END,
       tdmat, CASE WHEN NOT isnan(tdnomprc) THEN tdnomprc END AS tdnomprc
FROM treasury_days
