-- The current index days, with how many copies each had and whether they differed.
-- uses: current_index_days
SELECT market_id, trade_day, * EXCLUDE (market_id, trade_day)
FROM current_index_days
JOIN (
    SELECT
        market_id,
        trade_day,
        count(*) AS copies,
        count(
            DISTINCT [open_price, high_price, low_price, close_price, tri_close]
        ) > 1 AS conflicting
    FROM index_store
    GROUP BY ALL
) USING (market_id, trade_day)
