"""Incremental sessionization of streaming events into per-device visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import period_start
from footfall.operators.frames import stack
from footfall.operators.joins import (
    LookupTable,
    is_large_history,
    join_lookups,
    prefilter_by_batch,
)
from footfall.operators.pruning import (
    compute_day_ranges,
    on_days_of,
    overlaps_any_range,
)
from footfall.plans.behaviour.visits import (
    SESSION_TIMEOUT_SECONDS,
    has_device_and_valid_time,
)
from footfall.schemas import EVENTS
from footfall.scratch import materialize, new_folder_path
from footfall.sources.summaries import UpsertTable
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

_COLUMNS = ("id", "device_id", "time_stamp", "collection")
_BUCKET_KEY = ("slot", "device_id")


def _time_bucket(seconds: str) -> Column:
    """Return the bucket start. Buckets are one session timeout wide, so a device's events in a bucket share a visit."""
    return period_start(seconds, SESSION_TIMEOUT_SECONDS)


class LiveVisits:
    """A visits table in which arbitrarily late events can extend a visit or merge two visits.

    Spark's ``session_window`` emits a visit only after the watermark has finalized it. Here each
    micro-batch upserts only the affected visits, and an event log tracks the ids already counted.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._log = Table(spark, f"{target}/events")
        self._visits = UpsertTable(
            Table(spark, f"{target}/visits"), ["started_at", "device_id"]
        )

    def start(self, events: DataFrame, options: QueryOptions) -> StreamingQuery:
        log_entries = events.where(
            F.isnotnull("id") & has_device_and_valid_time()
        ).select(
            "device_id",
            _time_bucket("time_stamp").alias("slot"),
            "time_stamp",
            "id",
            F.col("collection").eqNullSafe("cart_add").alias("is_cart"),
        )
        return start_query(log_entries, self._add, options)

    def read(self) -> DataFrame:
        return self._visits.read().select(
            "device_id", "started_at", "ended_at", "events", "has_cart"
        )

    def _add(self, batch_df: DataFrame) -> None:
        """Log a micro-batch and upsert its visits. Visits count distinct ids, so replaying a batch is safe."""
        log_snapshot = self._log.append(batch_df.sortWithinPartitions("slot", "id"))
        processed_revision = self._visits.table.snapshot().source_revision
        new_events = self._log.read(log_snapshot.after(processed_revision))
        prior_events = self._log.read(
            log_snapshot.only(lambda folder: folder.revision <= processed_revision)
        )

        spans = materialize(self._touched_spans(new_events))
        visits = (
            stack(
                [
                    spans.withColumn("events", F.expr("if(is_merger, 0, events)")),
                    _find_uncounted_events(spans, new_events, prior_events),
                ]
            )
            .groupBy("device_id", F.col("visit_start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                F.bool_or("has_cart").alias("has_cart"),
            )
        )
        self._visits.upsert(
            visits,
            spans.where("is_stored AND started_at <> visit_start"),
            log_snapshot.revision,
        )
        self._log.fold(lambda df: df.orderBy("slot", "id"))

    def _touched_spans(self, new_events: DataFrame) -> DataFrame:
        """Return the time spans of new events and affected stored visits, each with its ``visit_start``.

        ``is_merger`` flags visits that merge several stored visits. New events are pre-aggregated to one
        span per time bucket, so each device's window partition is bounded by time rather than event count.
        """
        spans = new_events.groupBy(*_BUCKET_KEY).agg(
            F.expr("min(time_stamp) AS started_at"),
            F.expr("max(time_stamp) AS ended_at"),
            F.expr("0L AS events"),
            F.expr("bool_or(is_cart) AS has_cart"),
            F.expr("false AS is_stored"),
        )
        if self._visits.table.exists():
            stored_visits = self._visits.read(
                lambda changes: _find_affected_visit_changes(changes, new_events)
            )
            spans = stack([spans, stored_visits.selectExpr("*", "true AS is_stored")])

        device_window = Window.partitionBy("device_id").orderBy(
            "started_at", "is_stored"
        )
        max_prior_end = F.max("ended_at").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_timeout = F.coalesce(
            F.col("started_at") - max_prior_end <= SESSION_TIMEOUT_SECONDS, F.lit(False)
        )
        return (
            spans.withColumn("opens_at", F.when(~within_timeout, F.col("started_at")))
            .withColumn("visit_start", F.max("opens_at").over(device_window))
            .selectExpr(
                "* EXCEPT (slot, opens_at)",
                "count_if(is_stored) OVER (PARTITION BY device_id, visit_start) > 1 AS is_merger",
                "bool_and(is_stored) OVER (PARTITION BY device_id, visit_start) AS is_untouched",
            )
            .where("NOT is_untouched")
        )


def _find_affected_visit_changes(
    changes: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Prune the change log to the visits that the new events could affect.

    Visits only grow and a tombstone repeats the last span, so a visit's latest change is kept whenever an earlier one is.
    """
    if not is_large_history(changes):
        return changes
    overlaps_batch = overlaps_any_range(
        "started_at",
        "ended_at",
        compute_day_ranges(new_events, "time_stamp", SESSION_TIMEOUT_SECONDS),
    )
    return prefilter_by_batch(changes.where(overlaps_batch), new_events, ["device_id"])


def _find_uncounted_events(
    spans: DataFrame, new_events: DataFrame, prior_events: DataFrame
) -> DataFrame:
    """Return one row with ``events`` = 1 for each id that an affected visit has not yet counted.

    An extended visit needs prior events only to deduplicate resent ids, which avoids rescanning long-running
    bot visits in every batch. Merged visits may share ids, so all their events are recounted.
    """
    covered_buckets = F.sequence(
        _time_bucket("started_at"),
        _time_bucket("ended_at"),
        F.lit(SESSION_TIMEOUT_SECONDS),
    )
    buckets = spans.select(
        "device_id",
        F.explode(covered_buckets).alias("slot"),
        "visit_start",
        "is_merger",
    ).distinct()
    if is_large_history(prior_events):
        merged_visit_buckets = buckets.where("is_merger")
        resent_events = prefilter_by_batch(
            prior_events.where(on_days_of(buckets, "slot")), new_events, ["id"]
        )
        prior_events = resent_events.union(
            prefilter_by_batch(
                prior_events.where(on_days_of(merged_visit_buckets, "slot")),
                merged_visit_buckets,
                _BUCKET_KEY,
            )
        )

    log_entries = new_events.selectExpr(*_BUCKET_KEY, "id", "true AS is_fresh")
    log_entries = log_entries.union(
        prior_events.selectExpr(*_BUCKET_KEY, "id", "false AS is_fresh")
    )
    return (
        join_lookups(
            log_entries.distinct(),
            LookupTable(buckets, _BUCKET_KEY),
            spread_by=["id"],
            profile=log_entries,
        )
        .where("visit_start IS NOT NULL")
        .groupBy("device_id", "visit_start", "id")
        .agg(F.expr("bool_and(is_fresh OR is_merger) AS counts"))
        .where("counts")
        .selectExpr("device_id", "visit_start", "1L AS events")
    )


def stream_visit_sessions(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived events into a visits table, merging visits that a late event connects."""
    job = LiveVisits(spark, target or new_folder_path(spark, "live-visits"))
    replay(
        Dataset(spark, data)[EVENTS.name].select(*_COLUMNS, "msg_time"), job, batches
    )
    return job.read()
