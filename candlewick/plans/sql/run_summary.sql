-- uses: isolate_failures
SELECT symbol, prices, prices AS predictions, error IS NOT NULL AS failed, error
FROM isolate_failures
