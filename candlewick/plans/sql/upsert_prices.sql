-- uses: stage_batch, stored_bars
FROM stage_batch
UNION ALL
FROM stored_bars ANTI JOIN stage_batch USING (symbol, date)
