-- The crossover of each symbol's closes in $rows, at lengths 20 and 50.
WITH closes AS (SELECT *, symbol AS series, close AS price, 20 AS fast, 50 AS slow FROM $rows)
FROM {crossover(closes)}
