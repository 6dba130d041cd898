SELECT secid, date, count(*) AS contracts,
       coalesce(sum(volume) FILTER (cp_flag = 'C'), 0) AS call_volume,
       coalesce(sum(volume) FILTER (cp_flag = 'P'), 0) AS put_volume,
       coalesce(sum(open_interest), 0) AS open_interest,
       put_volume / nullif(call_volume, 0) AS put_call_ratio,
       sum(impl_volatility * weight) / sum(weight) AS mean_volatility
FROM (SELECT *, if(impl_volatility IS NOT NULL AND open_interest > 0, open_interest, NULL) AS weight
      FROM keyed_quotes)
GROUP BY secid, date
