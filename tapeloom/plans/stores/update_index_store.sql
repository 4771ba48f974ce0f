-- The index store with the days that complete requests offer and that it did not hold.
-- uses: index_price_feed, total_return_feed
WITH requests AS (
    SELECT
        request_day,
        min(payload_id)
            FILTER (payload_id IN (SELECT payload_id FROM index_price_feed)) AS price_id,
        min(payload_id)
            FILTER (payload_id IN (SELECT payload_id FROM total_return_feed)) AS tri_id
    FROM json_payloads
    GROUP BY market_id, request_day
    HAVING price_id IS NOT NULL AND tri_id IS NOT NULL
),
prices AS (
    SELECT *
    FROM index_price_feed
    JOIN requests ON payload_id = price_id
    QUALIFY row_no = max(row_no) OVER (PARTITION BY payload_id, trade_day)
),
total_returns AS (
    SELECT *
    FROM total_return_feed
    JOIN requests ON payload_id = tri_id
    QUALIFY row_no = max(row_no) OVER (PARTITION BY payload_id, trade_day)
),
offers AS (
    SELECT market_id, trade_day, open_price, high_price, low_price, close_price, tri_close
    FROM prices
    FULL JOIN total_returns USING (market_id, request_day, trade_day)
    QUALIFY request_day = min(request_day) OVER (PARTITION BY market_id, trade_day)
)
SELECT *, false AS inserted FROM index_store
UNION ALL
SELECT NULL, *, true FROM offers ANTI JOIN index_store USING (market_id, trade_day)
