-- The runs of trading days that are missing between a market's first and last stored day.
-- uses: trading_days
WITH held AS (
    SELECT 'index_store' AS store_name, market_id, trade_day FROM index_store
    UNION
    SELECT 'oi_store', market_id, trade_day FROM oi_store
),
spans AS (
    SELECT store_name, market_id, min(trade_day) AS first_day, max(trade_day) AS last_day
    FROM held
    GROUP BY ALL
),
missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY store_name, market_id ORDER BY day_no) AS run
    FROM spans
    JOIN trading_days ON trade_day BETWEEN first_day AND last_day
    ANTI JOIN held USING (store_name, market_id, trade_day)
)
SELECT
    store_name,
    market_id,
    min(trade_day) AS first_missing,
    max(trade_day) AS last_missing,
    count(*)::INT AS missing_days
FROM missing
GROUP BY store_name, market_id, run
