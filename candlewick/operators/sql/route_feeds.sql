-- uses: symbol_universe
SELECT
    symbol,
    feed,
    asset_class,
    row_number() OVER (PARTITION BY symbol ORDER BY priority, feed)::INTEGER AS try_order
FROM symbol_universe
JOIN feed_routes ON enabled AND asset_class = if(symbol = 'BTC-USD', 'btc', 'equity')
