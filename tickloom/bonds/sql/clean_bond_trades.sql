SELECT * FROM standing_trades
