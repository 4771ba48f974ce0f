-- The current index days with the newest published figures laid over them.
-- uses: current_index_days, newest_index_days
WITH merged AS (
    SELECT
        market_id,
        trade_day,
        coalesce(offered.open_price, held.open_price) AS open_price,
        coalesce(offered.high_price, held.high_price) AS high_price,
        coalesce(offered.low_price, held.low_price) AS low_price,
        coalesce(offered.close_price, held.close_price) AS close_price,
        coalesce(offered.tri_close, held.tri_close) AS tri_close,
        held.doc_id,
        [held.open_price, held.high_price, held.low_price, held.close_price, held.tri_close] AS was
    FROM current_index_days AS held
    FULL JOIN newest_index_days AS offered USING (market_id, trade_day)
)
SELECT
    * EXCLUDE (doc_id, was),
    CASE
        WHEN doc_id IS NULL THEN 'inserted'
        WHEN was IS DISTINCT FROM [open_price, high_price, low_price, close_price, tri_close]
            THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM merged
