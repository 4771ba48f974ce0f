-- Daily index prices from the accepted five-cell answers.
-- uses: index_rows
SELECT
    payload_id,
    row_no,
    market_id,
    trade_day,
    numbers[1] AS open_price,
    numbers[2] AS high_price,
    numbers[3] AS low_price,
    numbers[4] AS close_price
FROM index_rows
WHERE feed = 'index_price' AND width = 5
