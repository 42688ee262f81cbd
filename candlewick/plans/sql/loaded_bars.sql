-- The bars that the daily run adds.
-- uses: feed_failover
FROM {newest_bars(feed_failover)}
