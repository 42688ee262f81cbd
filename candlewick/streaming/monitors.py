"""Streaming monitors for feed health, outages and backfill latency.

Responses count no matter how late they arrive, so they must be retained indefinitely. They are
stored, without their bodies, in a table under the ``state`` directory rather than in Spark's state
store. Upserting each micro-batch into that table deduplicates redelivered responses. The affected
metrics are then recomputed from the surrounding weeks, so replaying a batch is idempotent.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    unix_micros,
    upper,
    when,
    window,
)

from candlewick.frames import keep_greatest, skew_join
from candlewick.functions.dates import MICROS_PER_SECOND, floor_div, to_micros
from candlewick.operators.bars import cumulative_window
from candlewick.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, build_schema
from candlewick.scratch import checkpoint
from candlewick.sources.payloads import (
    HTTP_TOO_MANY_REQUESTS,
    is_usable,
    with_upper_symbol,
)
from candlewick.sources.tables import KeyedTable, TableLayout
from candlewick.streaming.runner import process_available_batches

HEALTH_WINDOW = "6 hours"
HEALTH_SLIDE = "1 hour"
OUTAGE_GAP = timedelta(hours=36)
RESPONSE_DEADLINE = timedelta(hours=1)

# Every duration above is shorter than a week, so reading the adjacent weeks is always sufficient.
_WEEK_SQL = "cast(unix_seconds({}) div (7 * 86400) as int)"

RESPONSES_LAYOUT = TableLayout(
    build_schema(
        payload_id=LONG,
        symbol=STRING,
        fetched_at=TIMESTAMP,
        request_id=LONG,
        feed=STRING,
        status=INT,
        is_usable=BOOLEAN,
    ),
    key=("payload_id",),
    period="week",
    period_sql=_WEEK_SQL.format("fetched_at"),
)

HEALTH_LAYOUT = TableLayout(
    build_schema(
        feed=STRING,
        window_start=TIMESTAMP,
        responses=LONG,
        usable=LONG,
        throttled=LONG,
        timed_out=LONG,
    ),
    key=("feed", "window_start"),
    period="week",
    period_sql=_WEEK_SQL.format("window_start"),
)

# One row per time slot with failures. Only an outage's first slot stores its end time and failure
# count (null in the other slots), so no deletes are needed when a late failure merges two outages.
OUTAGES_LAYOUT = TableLayout(
    build_schema(
        symbol=STRING,
        feed=STRING,
        slot=TIMESTAMP,
        slot_failures=LONG,
        slot_last=TIMESTAMP,
        first_failure=TIMESTAMP,
        last_failure=TIMESTAMP,
        failures=LONG,
    ),
    key=("symbol", "feed", "slot"),
    period="week",
    period_sql=_WEEK_SQL.format("slot"),
)

LATENCY_LAYOUT = TableLayout(
    build_schema(
        request_id=LONG,
        symbol=STRING,
        requested_at=TIMESTAMP,
        answers=LONG,
        first_answer_at=TIMESTAMP,
    ),
    key=("request_id",),
    period="week",
    period_sql=_WEEK_SQL.format("requested_at"),
)


def track_feed_health(payloads: DataFrame, path: str, state: str) -> DataFrame:
    """Update each feed's sliding-window response counts at ``path``, and return them."""
    table = KeyedTable(payloads.sparkSession, path, HEALTH_LAYOUT)
    table.create()
    status = col("status")
    window_start = window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE).start

    def update_health(incoming: DataFrame, history: DataFrame) -> None:
        counts = history.groupBy("feed", window_start.alias("window_start")).agg(
            count("*").alias("responses"),
            count_if("is_usable").alias("usable"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            count_if(status.isNull()).alias("timed_out"),
        )
        affected_keys = incoming.select(
            "feed", window_start.alias("window_start")
        ).distinct()
        table.upsert(counts.join(affected_keys, list(HEALTH_LAYOUT.key), "semi"))

    _process_response_stream(payloads, state, update_health)
    return table.read()


def track_outages(payloads: DataFrame, path: str, state: str) -> DataFrame:
    """Update the outages per symbol and feed at ``path``, and return them, including ongoing ones.

    Failures at most ``OUTAGE_GAP`` apart form one outage. A session window would send all of a hot
    symbol's failures to one task, so they are pre-aggregated into tumbling windows (slots) as long
    as the gap. Failures within a slot always belong to the same outage, so only the slots need to
    be sessionized.
    """
    table = KeyedTable(payloads.sparkSession, path, OUTAGES_LAYOUT)
    table.create()
    slot = window("fetched_at", f"{to_micros(OUTAGE_GAP)} microseconds").start.alias(
        "slot"
    )

    def update_outages(incoming: DataFrame, history: DataFrame) -> None:
        slots = history.groupBy("symbol", "feed", slot).agg(
            count("*").alias("slot_failures"),
            F.max("fetched_at").alias("slot_last"),
            F.min("fetched_at").alias("first_failure"),
        )
        affected_keys = incoming.select("symbol", "feed", slot).distinct()
        changed_slots = checkpoint(
            slots.join(affected_keys, list(OUTAGES_LAYOUT.key), "semi")
        )
        existing = table.read().join(changed_slots, ["symbol", "feed"], "left_semi")
        # A slot's failure count never decreases, so the version with the highest count is current.
        versions = existing.unionByName(changed_slots, allowMissingColumns=True)
        updated = _sessionize_outages(
            keep_greatest(versions, OUTAGES_LAYOUT.key, OUTAGES_LAYOUT.precedence)
        )
        table.upsert(updated.subtract(existing))

    _process_response_stream(payloads.filter(~is_usable()), state, update_outages)
    outages = table.read().filter(col("failures").isNotNull())
    return outages.select("symbol", "feed", "first_failure", "last_failure", "failures")


def track_backfill_latency(
    requests: DataFrame, payloads: DataFrame, path: str, state: str
) -> DataFrame:
    """Update and return each request's on-time response count and first-response latency.

    A request is written to ``path`` as soon as it arrives, even if it has no responses yet.
    Responses may arrive before or after their request.
    """
    table = KeyedTable(requests.sparkSession, path, LATENCY_LAYOUT)
    responses_table = _get_responses_table(payloads, state)
    table.create()
    request_stream = requests.select(
        "request_id", upper("symbol").alias("symbol"), "requested_at"
    )
    response_stream = _without_body(
        payloads.filter(is_usable() & col("request_id").isNotNull())
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch = checkpoint(batch)
        responses_table.upsert(batch)
        week_sql = _WEEK_SQL.format("coalesce(requested_at, fetched_at)")
        weeks = _include_adjacent_weeks(
            {week for (week,) in batch.selectExpr(week_sql).distinct().collect()}
        )
        stored_requests = (
            table.read(periods=weeks)
            .join(batch, "request_id", "semi")
            .select(*request_stream.columns)
        )
        affected_requests = stored_requests.union(
            batch.dropna(subset="requested_at").select(*request_stream.columns)
        ).distinct()
        responses = responses_table.read(periods=_include_adjacent_weeks(weeks)).select(
            "request_id", "fetched_at"
        )
        is_on_time = _latency_micros("fetched_at").between(
            0, to_micros(RESPONSE_DEADLINE)
        )
        on_time_responses = skew_join(
            responses, affected_requests, ["request_id"]
        ).filter(is_on_time)
        events = affected_requests.unionByName(
            on_time_responses, allowMissingColumns=True
        )
        totals = events.groupBy(*request_stream.columns).agg(
            count("fetched_at").alias("answers"),
            F.min("fetched_at").alias("first_answer_at"),
        )
        table.upsert(totals)

    process_available_batches(
        request_stream.unionByName(response_stream, allowMissingColumns=True),
        state,
        process_batch,
    )
    wait_seconds = floor_div(
        _latency_micros("first_answer_at"), MICROS_PER_SECOND
    ).alias("wait_seconds")
    return table.read().select(
        "request_id", "symbol", "answers", "first_answer_at", wait_seconds
    )


def _process_response_stream(
    payloads: DataFrame,
    state: str,
    update_metrics: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Upsert each micro-batch into the responses table, then call ``update_metrics``.

    The callback receives the batch and all stored responses from the same and adjacent weeks.
    """
    responses_table = _get_responses_table(payloads, state)

    def process_batch(batch: DataFrame, _: int) -> None:
        with responses_table.stage(batch) as staged:
            responses_table.merge(staged)
            update_metrics(
                staged.rows,
                responses_table.read(periods=_include_adjacent_weeks(staged.periods)),
            )

    process_available_batches(_without_body(payloads), state, process_batch)


def _get_responses_table(payloads: DataFrame, state: str) -> KeyedTable:
    return KeyedTable(payloads.sparkSession, f"{state}/responses", RESPONSES_LAYOUT)


def _without_body(payloads: DataFrame) -> DataFrame:
    flagged = with_upper_symbol(payloads).withColumn("is_usable", is_usable())
    return flagged.select(*RESPONSES_LAYOUT.schema.names)


def _include_adjacent_weeks(weeks: set[int]) -> set[int]:
    return {week + offset for week in weeks for offset in (-1, 0, 1)}


def _latency_micros(response_time_column: str) -> Column:
    return unix_micros(response_time_column) - unix_micros("requested_at")


def _sessionize_outages(slots: DataFrame) -> DataFrame:
    slot_window = Window.partitionBy("symbol", "feed").orderBy("slot")
    gap_micros = unix_micros("first_failure") - unix_micros(
        lag("slot_last").over(slot_window)
    )
    is_outage_start = col("opens")
    outage_window = Window.partitionBy("symbol", "feed", "outage")
    return (
        slots.withColumn(
            "opens", coalesce(gap_micros > to_micros(OUTAGE_GAP), lit(True))
        )
        .withColumn(
            "outage", count_if(is_outage_start).over(cumulative_window(slot_window))
        )
        .withColumn(
            "last_failure",
            when(is_outage_start, F.max("slot_last").over(outage_window)),
        )
        .withColumn(
            "failures",
            when(is_outage_start, F.sum("slot_failures").over(outage_window)),
        )
        .select(*OUTAGES_LAYOUT.schema.names)
    )
