-- The crossover over stored and newly loaded bars together.
-- uses: loaded_bars, stored_bars
WITH bars AS (
    SELECT *, true AS loaded FROM loaded_bars
    UNION ALL BY NAME
    SELECT *, false AS loaded FROM stored_bars
)
FROM {default_crossover(bars)}
