-- Responses from enabled feeds whose body should be JSON but is not.
-- uses: responses
SELECT symbol, request_id, 'No bars: invalid JSON from feed ' || feed AS error
FROM responses JOIN feed_routes USING (feed)
WHERE garbled AND enabled AND asset_class = if(symbol = 'BTC-USD', 'btc', 'equity')
