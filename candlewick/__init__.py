"""Daily market bars and moving-average signals on Apache Spark."""

from candlewick.operators.signals import Lengths, ma_crossover
from candlewick.operators.watchlists import symbol_universe
from candlewick.plans.backfill import run_backfill
from candlewick.plans.daily import History, run_daily
from candlewick.plans.reports import Run
from candlewick.sources.snapshot import Snapshot
from candlewick.sources.store import Store

__all__ = [
    "History",
    "Lengths",
    "Run",
    "Snapshot",
    "Store",
    "ma_crossover",
    "run_backfill",
    "run_daily",
    "symbol_universe",
]
__version__ = "0.2.0"
