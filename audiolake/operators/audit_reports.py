"""Reports over the parsed audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.functions.columns import seconds_between
from audiolake.operators.indexing import prefix_sum
from audiolake.sources.audit_log import AUDIT_EVENTS_SQL

LIFECYCLE_EVENTS = {"last_started": "download_started", "last_completed": "download_completed",
                    "last_failed": "download_failed", "last_removed": "dataset_removed"}


def audit_daily_counts(events: DataFrame) -> DataFrame:
    """Events and distinct datasets per UTC day and event type."""
    return (events.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("dataset").alias("datasets")))


def failure_breakdown(events: DataFrame) -> DataFrame:
    """Failed downloads and validation errors by error type and message."""
    return (events.filter(F.col("event_type").isin("download_failed", "validation_error"))
            .groupBy("event_type", "error_type", "error")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("dataset").alias("datasets")))


def dataset_lifecycle(events: DataFrame) -> DataFrame:
    """Latest start, completion, failure and removal of each dataset, and whether it is present."""
    rows = events.filter(F.col("dataset").isNotNull() & F.col("timestamp").isNotNull())
    aggs = [F.max(F.when(F.col("event_type") == t, F.col("timestamp"))).alias(name)
            for name, t in LIFECYCLE_EVENTS.items()]
    present = F.coalesce(F.col("last_completed").isNotNull()
                         & (F.col("last_removed").isNull()
                            | (F.col("last_completed") > F.col("last_removed"))), F.lit(False))
    return rows.groupBy("dataset").agg(*aggs).withColumn("present", present)


def storage_change_timeline(events: DataFrame) -> DataFrame:
    """Cumulative storage change over ``storage_changed`` events, by time then line."""
    changes = (events.filter((F.col("event_type") == "storage_changed")
                             & F.col("timestamp").isNotNull() & F.col("change_bytes").isNotNull())
               .select("line_no", "timestamp", "change_bytes"))
    return (prefix_sum(changes, None, ["timestamp", "line_no"], "change_bytes",
                       "cumulative_change_bytes")
            .select("line_no", "timestamp", "change_bytes",
                    F.col("cumulative_change_bytes").cast("bigint")))


def retry_queue(events: DataFrame, max_retries: int = 3) -> DataFrame:
    """Datasets whose latest download failed, with the failures since anything else happened.

    ``retry`` tells whether another attempt is allowed; the first attempt is
    no retry. Only completions and removals end a run of failures.
    """
    rows = (events.filter(F.col("dataset").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("event_type").isin("download_completed", "download_failed",
                                                     "dataset_removed"))
            .select("dataset", "event_type", F.struct("timestamp", "line_no").alias("at")))
    failed = F.col("event_type") == "download_failed"
    settled = rows.filter(~failed).groupBy("dataset").agg(F.max("at").alias("_settled"))
    return (rows.filter(failed).join(settled, "dataset", "left")
            .filter(F.col("_settled").isNull() | (F.col("at") > F.col("_settled")))
            .groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("failures"), F.min("at.timestamp").alias("first_failed_at"),
                 F.max("at.timestamp").alias("last_failed_at"))
            .withColumn("retry", F.col("failures") <= max_retries))


def request_turnaround(adds: DataFrame, events: DataFrame) -> DataFrame:
    """When the dataset of each add request was first downloaded after the request.

    ``adds`` has ``seq, hf_id, committed_at``. Requests and events of a dataset
    are walked once from the latest back, so many requests for one dataset
    never meet each of its events. A failure at the very time of the
    completion no longer counts as before it.
    """
    log = (events.filter(F.col("timestamp").isNotNull()
                         & F.col("event_type").isin("download_completed", "download_failed"))
           .select(F.col("dataset").alias("hf_id"), F.col("timestamp").alias("at"),
                   F.when(F.col("event_type") == "download_completed", 1).otherwise(2).alias("step"),
                   F.lit(None).cast("bigint").alias("seq")))
    asked = adds.select("hf_id", F.col("committed_at").alias("at"), F.lit(0).alias("step"), "seq")
    back = (Window.partitionBy("hf_id").orderBy(F.desc("at"), F.desc("step"), "seq")
            .rowsBetween(Window.unboundedPreceding, 0))
    later = asked.unionByName(log).withColumn(
        "_failures", F.sum(F.when(F.col("step") == 2, 1).otherwise(0)).over(back))
    done = F.last(F.when(F.col("step") == 1, F.struct("at", "_failures")), ignorenulls=True).over(back)
    return (later.withColumn("_done", done).filter(F.col("step") == 0)
            .select("seq", "hf_id", F.col("_done.at").alias("completed_at"),
                    seconds_between(F.col("_done.at"), F.col("at")).alias("wait_seconds"),
                    (F.col("_failures") - F.coalesce(F.col("_done._failures"), F.lit(0))).alias("failures")))


RETRY_QUEUE_SQL = f"""
WITH e AS (
  SELECT dataset, timestamp, line_no, event_type = 'download_failed' AS failed,
         row_number() OVER (PARTITION BY dataset ORDER BY timestamp DESC, line_no DESC) AS back
  FROM ({AUDIT_EVENTS_SQL})
  WHERE dataset IS NOT NULL AND timestamp IS NOT NULL
    AND event_type IN ('download_completed', 'download_failed', 'dataset_removed')
), s AS (SELECT dataset, MIN(back) FILTER (NOT failed) AS settled FROM e GROUP BY dataset)
SELECT dataset, COUNT(*)::BIGINT AS failures, MIN(timestamp) AS first_failed_at,
       MAX(timestamp) AS last_failed_at, COUNT(*) <= 1 AS retry
FROM e JOIN s USING (dataset) WHERE settled IS NULL OR back < settled GROUP BY dataset
"""

AUDIT_DAILY_COUNTS_SQL = f"""
SELECT timestamp::DATE AS day, event_type, COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT dataset)::BIGINT AS datasets
FROM ({AUDIT_EVENTS_SQL}) WHERE timestamp IS NOT NULL GROUP BY ALL
"""

FAILURE_BREAKDOWN_SQL = f"""
SELECT event_type, error_type, error, COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT dataset)::BIGINT AS datasets
FROM ({AUDIT_EVENTS_SQL})
WHERE event_type IN ('download_failed', 'validation_error') GROUP BY ALL
"""

DATASET_LIFECYCLE_SQL = f"""
WITH g AS (
  SELECT dataset,
         MAX(timestamp) FILTER (WHERE event_type = 'download_started') AS last_started,
         MAX(timestamp) FILTER (WHERE event_type = 'download_completed') AS last_completed,
         MAX(timestamp) FILTER (WHERE event_type = 'download_failed') AS last_failed,
         MAX(timestamp) FILTER (WHERE event_type = 'dataset_removed') AS last_removed
  FROM ({AUDIT_EVENTS_SQL})
  WHERE dataset IS NOT NULL AND timestamp IS NOT NULL GROUP BY dataset
)
SELECT *, COALESCE(last_completed IS NOT NULL
                   AND (last_removed IS NULL OR last_completed > last_removed), false) AS present
FROM g
"""

STORAGE_CHANGE_TIMELINE_SQL = f"""
SELECT line_no, timestamp, change_bytes,
       (SUM(change_bytes) OVER (ORDER BY timestamp, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS cumulative_change_bytes
FROM ({AUDIT_EVENTS_SQL})
WHERE event_type = 'storage_changed' AND timestamp IS NOT NULL AND change_bytes IS NOT NULL
"""
