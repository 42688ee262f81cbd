-- uses: good_closes
SELECT symbol, date, close, median(close) OVER around AS median_close
FROM good_closes
WINDOW around AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 3 AND (close > 4 * median_close OR close < median_close / 4)
