-- The first six cells of every row of the answers that are as wide as their fields.
-- uses: envelope_rows
SELECT
    payload_id,
    row_no,
    market_id,
    request_day AS trade_day,
    replace(cells[1], ',', '') AS block_mark,
    replace(cells[2], ',', '') AS stock_code,
    replace(cells[3], ',', '') AS stock_name,
    replace(cells[4], ',', '') AS buy_shares,
    replace(cells[5], ',', '') AS sell_shares,
    replace(cells[6], ',', '') AS net_shares,
    (cells[1] IS NOT DISTINCT FROM '*')::INT AS block_trade
FROM envelope_rows
WHERE feed = 'foreign_stock' AND len(fields) >= 6 AND width = len(fields)
