-- The versions of an index day that differ from the version before.
-- uses: index_price_feed
WITH versions AS (
    SELECT *
    FROM index_price_feed
    QUALIFY row_no = max(row_no) OVER (PARTITION BY payload_id, trade_day)
)
SELECT
    market_id,
    trade_day,
    payload_id,
    lag(payload_id) OVER fetches AS previous_payload_id,
    (open_price IS DISTINCT FROM lag(open_price) OVER fetches)::INT
        + (high_price IS DISTINCT FROM lag(high_price) OVER fetches)::INT
        + (low_price IS DISTINCT FROM lag(low_price) OVER fetches)::INT
        + (close_price IS DISTINCT FROM lag(close_price) OVER fetches)::INT AS changed_fields,
    lag(close_price) OVER fetches AS old_close,
    close_price AS new_close
FROM versions
WINDOW fetches AS (PARTITION BY market_id, trade_day ORDER BY payload_id)
QUALIFY previous_payload_id IS NOT NULL AND changed_fields > 0
