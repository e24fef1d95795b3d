-- The archived trades with a positive price and quantity.
SELECT * FROM (${archived_trades}) WHERE price > 0 AND quantity > 0
