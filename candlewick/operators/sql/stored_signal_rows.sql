-- The winning version of every dated stored signal.
SELECT DISTINCT ON (symbol, as_of) *
FROM stored_signals
WHERE as_of IS NOT NULL
ORDER BY
    load_ts DESC, fast_ma DESC, slow_ma DESC, signal DESC, next_day_signal DESC, model_version DESC
