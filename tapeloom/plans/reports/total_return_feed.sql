-- Daily total-return closes from the accepted two-cell answers.
-- uses: index_rows
SELECT payload_id, row_no, market_id, trade_day, numbers[1] AS tri_close
FROM index_rows
WHERE feed = 'index_total_return' AND width = 2
