-- The history of foreign dealing with the first answer of every day that it did not hold.
-- uses: foreign_stock_feed
WITH first_answers AS (
    SELECT *
    FROM foreign_stock_feed
    ANTI JOIN foreign_flows USING (market_id, trade_day)
    QUALIFY payload_id = min(payload_id) OVER (PARTITION BY market_id, trade_day)
)
SELECT * FROM foreign_flows
UNION ALL
SELECT
    (SELECT coalesce(max(flow_id), 0) FROM foreign_flows)
        + row_number() OVER (ORDER BY payload_id, row_no),
    * EXCLUDE (payload_id, row_no, block_trade)
FROM first_answers
