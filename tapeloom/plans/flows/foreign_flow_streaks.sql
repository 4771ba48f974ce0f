-- The runs of three or more trading days on which a stock's net kept its sign.
-- uses: net_flows, trading_days
WITH numbered AS (
    SELECT
        *,
        day_no - row_number() OVER (PARTITION BY market_id, stock_code, side ORDER BY day_no) AS run
    FROM net_flows
    JOIN trading_days USING (trade_day)
)
SELECT
    market_id,
    stock_code,
    min(trade_day) AS first_day,
    max(trade_day) AS last_day,
    side,
    count(*)::INT AS streak_days,
    sum(net_shares)::BIGINT AS net_shares
FROM numbered
GROUP BY market_id, stock_code, side, run
HAVING count(*) >= 3
