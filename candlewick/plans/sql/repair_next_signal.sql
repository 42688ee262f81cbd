-- uses: stored_signal_rows
SELECT * REPLACE (
    coalesce(lead(signal) OVER (PARTITION BY symbol ORDER BY as_of), signal) AS next_day_signal
)
FROM stored_signal_rows
