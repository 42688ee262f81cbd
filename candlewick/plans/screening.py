"""A merge that quarantines anomalous bars until later batches confirm them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from candlewick.models.anomalies import anomaly_scores
from candlewick.operators.bars import conform_bars
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.plans.maintenance import merge_batch
from candlewick.scratch import checkpoint
from candlewick.sources.editions import publish, read_current
from candlewick.sources.store import Store

_log = logging.getLogger(__name__)


def screen_and_merge(
    store: Store,
    batch: DataFrame,
    quarantine_path: str,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Merge staged bars that pass the anomaly check and publish the rest to ``quarantine_path``.

    Previously quarantined bars are rescored with the batch, unless a later load has been stored for
    their symbol and date. A genuine level shift is therefore merged as soon as a second batch
    confirms it. Returns the changed signals.
    """
    store.create()
    prices = store.prices.read()
    candidates = conform_bars(batch, "batch_id", "feed")
    if (quarantined := read_current(store.spark, quarantine_path)) is not None:
        key_matches = (quarantined.symbol == prices.symbol) & (
            quarantined.date == prices.date
        )
        pending = quarantined.join(
            prices, key_matches & (quarantined.load_ts < prices.load_ts), "anti"
        )
        candidates = candidates.union(pending.select(*candidates.columns))
    scored = checkpoint(anomaly_scores(prices, candidates.distinct()))
    changes = merge_batch(
        store, scored.filter("NOT hold_back"), now=now, lengths=lengths
    )
    _log.info(
        "Held back %d bars under %s",
        publish(scored.filter("hold_back"), quarantine_path).count(),
        quarantine_path,
    )
    return changes
