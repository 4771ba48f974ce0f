-- Per market, the least-squares line from the foreign position's change to the next log return.
-- uses: current_entries, index_closes
WITH positions AS (
    SELECT DISTINCT ON (doc_id) market_id, trade_day, net_oi_lots::HUGEINT AS lots
    FROM current_entries
    WHERE product = '臺股期貨' AND investor = '外資'
    ORDER BY entry_no DESC
),
changes AS (
    SELECT *, lots - lag(lots) OVER (PARTITION BY market_id ORDER BY trade_day) AS x
    FROM positions
    WHERE lots IS NOT NULL
),
next_returns AS (
    SELECT *, lead(log_return) OVER (PARTITION BY market_id ORDER BY trade_day) AS y
    FROM index_closes
)
SELECT
    market_id,
    count(*) AS samples,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    CASE WHEN count(DISTINCT y) > 1 THEN corr(y, x) ^ 2 END AS r_squared
FROM changes
JOIN next_returns USING (market_id, trade_day)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY market_id
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
