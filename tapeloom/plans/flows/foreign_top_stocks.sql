-- The ten most bought and the ten most sold stocks of each market and day.
-- uses: net_flows
SELECT
    market_id,
    trade_day,
    side,
    (row_number() OVER by_size)::INT AS rank_no,
    stock_code,
    net_shares,
    block_trade
FROM net_flows
WINDOW by_size AS (
    PARTITION BY market_id, trade_day, side ORDER BY abs(net_shares) DESC, stock_code
)
QUALIFY rank_no <= 10
