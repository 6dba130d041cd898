SELECT seq, position, batch, series_code, kind, reason FROM checked_observations WHERE reason IS NOT NULL
