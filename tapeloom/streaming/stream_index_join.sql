-- The joined index series once all payloads have arrived.
-- uses: newest_index_days
SELECT * FROM newest_index_days
