-- uses: bar_loads
WITH versions AS (
    SELECT *, (load_ts AT TIME ZONE 'UTC')::DATE AS load_day FROM bar_loads
),
days AS (
    SELECT DISTINCT symbol, load_day AS known_on FROM versions WHERE batch_id IS NOT NULL
),
histories AS (
    SELECT DISTINCT ON (symbol, known_on, date)
        symbol, known_on, (symbol, known_on) AS series, date, close AS price, 20 AS fast, 50 AS slow
    FROM days JOIN versions USING (symbol)
    WHERE load_day <= known_on
    ORDER BY load_ts DESC, open DESC, high DESC, low DESC, close DESC
)
SELECT symbol, known_on, date AS as_of, fast_ma, slow_ma, signal
FROM {crossover(histories)}
QUALIFY date = max(date) OVER (PARTITION BY series)
