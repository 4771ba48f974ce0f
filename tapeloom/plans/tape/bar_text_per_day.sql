-- Each product's front-month bars of a day as lines of text.
-- uses: front_month_bars
SELECT
    product,
    file_day,
    strftime(file_day, '%Y%m%d.txt') AS file_name,
    count(*) AS bars,
    string_agg(
        concat_ws(
            ',',
            strftime(bar_end, '%Y-%m-%d,%H:%M:%S'),
            open_price::TEXT::DECIMAL(18, 2),
            high_price::TEXT::DECIMAL(18, 2),
            low_price::TEXT::DECIMAL(18, 2),
            close_price::TEXT::DECIMAL(18, 2)
        ),
        chr(10) ORDER BY bar_end
    ) AS bar_text
FROM front_month_bars
GROUP BY product, file_day
