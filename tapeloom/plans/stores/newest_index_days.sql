-- Each index day as last published by either feed.
-- uses: index_price_feed, total_return_feed
WITH prices AS (
    SELECT DISTINCT ON (market_id, trade_day) *
    FROM index_price_feed
    ORDER BY payload_id DESC, row_no DESC
),
total_returns AS (
    SELECT DISTINCT ON (market_id, trade_day) *
    FROM total_return_feed
    ORDER BY payload_id DESC, row_no DESC
)
SELECT
    market_id,
    trade_day,
    open_price,
    high_price,
    low_price,
    close_price,
    tri_close,
    prices.payload_id AS price_payload_id,
    total_returns.payload_id AS tri_payload_id
FROM prices
FULL JOIN total_returns USING (market_id, trade_day)
