-- uses: signal_history
SELECT
    date,
    count(*) AS symbols,
    count(*) FILTER (signal = 'BUY') AS buy_symbols,
    count(*) FILTER (signal = 'BUY' AND previous_signal = 'SELL') AS turned_buy,
    count(*) FILTER (signal = 'SELL' AND previous_signal = 'BUY') AS turned_sell,
    count(*) FILTER (ratio > 1) AS risers,
    count(*) FILTER (ratio < 1) AS fallers,
    sum(risers - fallers) OVER (ORDER BY date)::BIGINT AS balance
FROM signal_history
GROUP BY date
