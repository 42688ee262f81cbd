-- uses: watchlist_members
SELECT symbol, count(*) AS lists
FROM watchlist_members
GROUP BY symbol
