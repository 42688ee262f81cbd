"""Run reports: a per-task summary and a failure log explaining why tasks loaded no bars."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from candlewick.operators.bars import with_load_ts
from candlewick.operators.coverage import is_nonempty_window
from candlewick.operators.fetches import FetchResults
from candlewick.schemas import BAR_KEY
from candlewick.sources.editions import publish
from candlewick.sources.store import Store

INVALID_DATE_MESSAGE = "Invalid date format. Use YYYY-MM-DD."

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Result of a run: a ``summary`` row per task, its ``failures`` and the ``loaded`` bar keys."""

    summary: DataFrame
    failures: DataFrame
    loaded: DataFrame


def record_run(
    store: Store,
    job: str,
    tasks: DataFrame,
    join_key: str,
    fetches: FetchResults,
    now: datetime,
) -> Run:
    """Publish a run's summary and failures to the store as new editions, keeping earlier ones.

    ``tasks`` must contain the ``join_key`` column that matches responses to tasks, the ``task``
    name, a symbol, a date window if there was anything to fetch, and a ``bad_date`` flag for
    requests with an invalid date.
    """
    response_count = col("responses")
    error = col("error")
    failure_rules = {
        "bad_date": (col("bad_date"), lit(INVALID_DATE_MESSAGE)),
        None: (~is_nonempty_window().eqNullSafe(True) | (col("prices") > 0), lit(None)),
        "undecodable": (error.isNotNull(), error),
        "no_response": (response_count == 0, lit("No enabled feed has responded")),
        "feeds_down": (
            col("failed_responses") == response_count,
            lit("Every response has failed"),
        ),
        "no_data": (lit(True), lit("No feed had a bar in the window")),
    }
    first_match = coalesce(
        *(
            when(condition, array(lit(cause), message))
            for cause, (condition, message) in failure_rules.items()
        )
    )
    outcomes = fetches.with_response_counts(fetches.outcomes(tasks, join_key), join_key)
    classified = outcomes.withColumns(
        {"cause": first_match[0], "message": first_match[1]}
    )
    summary = publish(
        with_load_ts(classified.drop("bad_date"), now), f"{store.location}/runs/{job}"
    )

    log_cols = [
        "task",
        "symbol",
        "start_date",
        "end_date",
        "cause",
        "responses",
        "failed_responses",
    ]
    failed_tasks = summary.dropna(subset="cause").select(
        *log_cols, "message", "load_ts"
    )
    failures = publish(failed_tasks, f"{store.location}/failures")
    failure_count = failures.count()
    level = logging.WARNING if failure_count else logging.INFO
    _log.log(
        level,
        "The %s run had %d failures; see %s/failures",
        job,
        failure_count,
        store.location,
    )
    return Run(summary, failures, fetches.bars.select(*BAR_KEY).distinct())
