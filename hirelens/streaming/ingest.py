"""Structured Streaming ingest of the posting feed and of withdrawals.

Both streams keep one state entry per ``source_job_id`` in a streaming aggregation
whose result does not depend on arrival order, micro-batch sizes or restarts:

* postings: among valid rows (row rules only), the earliest arrival wins. The state
  holds ``min(struct(ingested_at, row))`` and ``max(struct(-ingested_at, row))``; the
  two agree exactly when a single distinct row holds the earliest ``ingested_at``,
  otherwise the posting is dropped as conflicting;
* withdrawals: the state holds the latest ``withdrawn_at`` per posting.

Changed state rows are emitted in update mode to ``foreachBatch``, which appends
them under the micro-batch id (each attempt in its own folder, so a replayed batch
never overwrites files). The current state is the row of the highest batch id per
key. Invalid posting rows go to a quarantine output with their reasons. Progress
and state live in the checkpoint folder, so a restarted query resumes after the
last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions import columns as C
from hirelens.operators.validate import RAW_COLUMNS, row_reasons

KEPT_COLUMNS = ["source_job_id", "ingested_at", "posted_date", "company_name", "portal_name", "min_salary",
                "max_salary", "job_count", "skills"]


def append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}"))
    return write


def start_query(query_df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries, which run side by side; the first failure stops the others and is raised."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def conformed_stream(raw: DataFrame) -> DataFrame:
    """Raw rows with their conformed values and row-level reasons (no cross-row rules)."""
    min_value = C.salary_value(F.col("min_salary"))
    max_value = C.salary_value(F.col("max_salary"))
    return raw.select(
        *RAW_COLUMNS, F.sha2(F.col("description"), 256).alias("description_digest"),
        row_reasons(min_value, max_value).alias("reasons"),
        min_value.alias("min_salary_value"), max_value.alias("max_salary_value"))


def first_valid_arrival(conformed: DataFrame) -> DataFrame:
    """Streaming aggregation: earliest valid row per posting, and whether it is unique."""
    valid = conformed.filter(F.size("reasons") == 0)
    row = F.struct(
        F.col("posted_date"), F.col("company_name"), F.col("portal_name"),
        F.col("min_salary_value").alias("min_salary"), F.col("max_salary_value").alias("max_salary"),
        F.col("job_count"), C.clean_members(F.col("skills")).alias("skills"),
        F.struct(*[F.col(c) for c in RAW_COLUMNS if c != "source_job_id"],
                 F.col("description_digest")).alias("raw"))
    micros = F.unix_micros(F.col("ingested_at"))
    return valid.groupBy("source_job_id").agg(
        F.min(F.struct(micros.alias("t"), row.alias("r"))).alias("lo"),
        F.max(F.struct((-micros).alias("t"), row.alias("r"))).alias("hi"))


def ingest_postings(spark: SparkSession, raw_stream: DataFrame, out_path: str,
                    available_now: bool = True) -> None:
    """Run (or resume) the posting ingest; state and outputs live below ``out_path``."""
    conformed = conformed_stream(raw_stream)
    kept = start_query(first_valid_arrival(conformed), append_changes(f"{out_path}/kept_updates"), f"{out_path}/_checkpoint/kept",
                  available_now=available_now)
    await_queries(kept, quarantine_rejected(conformed, out_path, available_now))


def quarantine_rejected(conformed: DataFrame, out_path: str, available_now: bool = True) -> StreamingQuery:
    """Start writing every rejected row with each of its reasons."""
    rejected = conformed.filter(F.size("reasons") > 0).select(
        "source_job_id", "ingested_at", F.explode("reasons").alias("reason"))
    return start_query(rejected, append_changes(f"{out_path}/quarantine"), f"{out_path}/_checkpoint/quarantine",
                       mode="append", available_now=available_now)


def quarantined_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """The rejected rows and reasons; of a batch that was written twice, one attempt counts."""
    rows = spark.read.parquet(f"{out_path}/quarantine")
    attempts = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(attempts, ["batch", "attempt"]).select("source_job_id", "ingested_at", "reason")


def latest_state(spark: SparkSession, path: str, key: str) -> DataFrame:
    updates = spark.read.parquet(path)
    w = Window.partitionBy(key).orderBy(F.col("_batch").desc())
    return updates.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def kept_postings(spark: SparkSession, out_path: str) -> DataFrame:
    """The current kept posting per source_job_id, as left by the ingest stream."""
    state = latest_state(spark, f"{out_path}/kept_updates", "source_job_id")
    unique = F.col("lo.r") == F.col("hi.r")
    return state.filter(unique).select(
        "source_job_id", F.timestamp_micros(F.col("lo.t")).alias("ingested_at"),
        *[F.col(f"lo.r.{c}").alias(c) for c in KEPT_COLUMNS[2:]])


def track_withdrawals(withdrawals_stream: DataFrame, out_path: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the latest withdrawal of each posting."""
    latest = withdrawals_stream.groupBy("source_job_id").agg(F.max("withdrawn_at").alias("last_withdrawn_at"))
    return start_query(latest, append_changes(f"{out_path}/withdrawal_updates"),
                       f"{out_path}/_checkpoint/withdrawals", available_now=available_now)


def ingest_withdrawals(spark: SparkSession, withdrawals_stream: DataFrame, out_path: str,
                       available_now: bool = True) -> None:
    await_queries(track_withdrawals(withdrawals_stream, out_path, available_now))


def not_withdrawn(kept: DataFrame, out_path: str) -> DataFrame:
    """The kept postings without a withdrawal at or after their arrival."""
    try:
        withdrawn = latest_state(kept.sparkSession, f"{out_path}/withdrawal_updates", "source_job_id")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return kept
    joined = kept.join(withdrawn.select("source_job_id", "last_withdrawn_at"), "source_job_id", "left")
    alive = F.col("last_withdrawn_at").isNull() | (F.col("last_withdrawn_at") < F.col("ingested_at"))
    return joined.filter(alive).drop("last_withdrawn_at")


def live_postings(spark: SparkSession, out_path: str) -> DataFrame:
    return not_withdrawn(kept_postings(spark, out_path), out_path).select("source_job_id", "ingested_at")


def daily_portal_counts(spark: SparkSession, out_path: str, late_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(counts per posted_date and portal with on_time and late, the late kept rows as corrections)."""
    kept = kept_postings(spark, out_path)
    delay = F.unix_micros("ingested_at") - F.unix_date("posted_date").cast("long") * F.lit(86_400_000_000)
    flagged = kept.withColumn("late", delay > late_days * 86_400_000_000)
    counts = flagged.groupBy("posted_date", "portal_name").agg(
        F.count(F.when(~F.col("late"), F.lit(1))).alias("on_time"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late"))
    corrections = flagged.filter("late").select("source_job_id", "posted_date", "portal_name", "ingested_at")
    return counts, corrections
