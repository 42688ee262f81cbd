-- Decoded bars from feeds that are enabled for their symbol, with the feed's priority.
-- uses: concat_pages
SELECT concat_pages.*, priority
FROM concat_pages JOIN feed_routes USING (feed)
WHERE enabled AND asset_class = if(symbol = 'BTC-USD', 'btc', 'equity')
