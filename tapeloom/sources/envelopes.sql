-- The answered JSON payloads whose data is a non-empty array of rows.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM json_payloads
    WHERE http_status BETWEEN 200 AND 299
)
SELECT
    payload_id,
    market_id,
    feed,
    request_day,
    if(json_type(document, '$.fields') = 'ARRAY', document ->> '$.fields[*]', NULL) AS fields,
    list_transform(json_extract(document, '$.data[*]'), lambda cells: cells ->> '$[*]') AS data
FROM documents
WHERE json_type(document, '$.data') = 'ARRAY'
    AND list_distinct(json_type(document, '$.data[*]')) = ['ARRAY']
