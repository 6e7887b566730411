"""Monthly hiring per country, kept current while postings and withdrawals arrive.

Both streams meet in what is known of each posting: its earliest valid arrival and its latest withdrawal.
Postings are kept in a fixed number of lists, each of which is one state, so that the calls of Python in a
micro-batch do not grow with its postings.
When an event changes where a posting counts, only the change is passed on: one less where it
counted before, one more where it counts now. Each micro-batch adds its changes to the stored figures,
a table of countries and months, and never looks at older postings again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirelens.functions import columns as C
from hirelens.operators.validate import version_hash
from hirelens.streaming import ingest

FIGURES = "country string, month int, postings long, jobs long"
# A list is rewritten whenever one of its postings changes: fewer lists would write more in small batches.
LISTS = 16_384
_STATE = "postings string"
# Earliest arrival, its row's hash, whether another row shares it, its cell, and the latest withdrawal.
_NEW = (None, None, False, None, None, None, None)


def counted_cell(state: tuple) -> tuple | None:
    """(country, month, jobs) where a posting counts, or None if it is disputed or withdrawn."""
    arrived, _, disputed, *cell, withdrawn = state
    live = arrived is not None and not disputed and (withdrawn is None or withdrawn < arrived)
    return tuple(cell) if live else None


def after_event(state: tuple, at: int, row: int | None, cell: tuple) -> tuple:
    """The state after an arrival, or after a withdrawal, which has no ``row``."""
    arrived, known, disputed, *held, withdrawn = state
    if row is None:
        return *state[:-1], at if withdrawn is None else max(at, withdrawn)
    if arrived is None or at < arrived:
        return at, row, False, *cell, withdrawn
    return arrived, known, disputed or at == arrived and row != known, *held, withdrawn


def _changes(key: tuple, batches: Iterator[pd.DataFrame], group: GroupState) -> Iterator[pd.DataFrame]:
    known = json.loads(group.get[0]) if group.exists else {}
    before = {}
    for batch in batches:
        # Numbers arrive as text, since pandas has no whole numbers beside missing ones.
        for posting, at, row, country, month, jobs in zip(*(batch[c] for c in ("posting", "at", "row", "country", "month", "jobs"))):
            state, posted = known.get(posting, _NEW), row is not None
            before.setdefault(posting, state)
            known[posting] = after_event(state, int(at), int(row) if posted else None, (country, int(month), int(jobs)) if posted else ())
    group.update((json.dumps(known, separators=(",", ":")),))
    moves = [(counted_cell(state), counted_cell(known[posting])) for posting, state in before.items()]
    rows = [(c[0], c[1], sign, sign * c[2]) for old, new in moves if old != new for c, sign in ((old, -1), (new, 1)) if c is not None]
    if rows:
        yield pd.DataFrame(rows, columns=["country", "month", "postings", "jobs"])


def events(postings: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Valid arrivals and withdrawals as one stream."""
    valid = ingest.conformed_stream(postings).filter(F.size("reasons") == 0)
    posting = F.col("source_job_id").cast("string").alias("posting")
    arrivals = valid.select(
        posting, F.unix_micros("ingested_at").cast("string").alias("at"),
        version_hash().cast("string").alias("row"), "country",
        (F.year("posted_date") * 12 + F.month("posted_date") - 1).cast("string").alias("month"),
        C.jobs(F.col("job_count")).cast("string").alias("jobs"))
    nothing = [F.lit(None).cast("string").alias(c) for c in ("row", "country", "month", "jobs")]
    return arrivals.unionByName(withdrawals.select(posting, F.unix_micros("withdrawn_at").cast("string").alias("at"), *nothing))


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The figures after the last batch (before a given one); of a batch written twice one attempt counts."""
    try:
        rows = spark.read.schema(f"{FIGURES}, batch long, attempt string").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    rows = rows if before is None else rows.filter(F.col("batch") < before)
    last = rows.agg(F.max(F.struct("batch", "attempt"))).first()[0]
    return rows.filter((F.col("batch") == last.batch) & (F.col("attempt") == last.attempt)).drop("batch", "attempt") if last else None


def _add_changes(path: str) -> Callable[[DataFrame, int], None]:
    def add(changes: DataFrame, batch_id: int) -> None:
        known = _stored(changes.sparkSession, path, batch_id)
        figures = (changes if known is None else changes.unionByName(known)).groupBy("country", "month").agg(
            F.sum("postings").alias("postings"), F.sum("jobs").alias("jobs"))
        figures.coalesce(1).write.parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return add


def follow_hiring(postings: DataFrame, withdrawals: DataFrame, out_path: str, available_now: bool = True) -> None:
    """Run (or resume) the trend over both streams; state and figures live below ``out_path``."""
    listed = events(postings, withdrawals).withColumn("list", F.pmod(F.xxhash64("posting"), F.lit(LISTS)))
    changes = listed.groupBy("list").applyInPandasWithState(
        _changes, FIGURES, _STATE, "update", GroupStateTimeout.NoTimeout)
    ingest.await_queries(ingest.start_query(changes, _add_changes(f"{out_path}/figures"), f"{out_path}/_checkpoint/trend",
                                            available_now=available_now))


def hiring_trend(spark: SparkSession, out_path: str) -> DataFrame:
    """Live postings and their openings per country and month, as of the last finished batch."""
    figures = _stored(spark, f"{out_path}/figures")
    if figures is None:
        figures = spark.createDataFrame([], FIGURES)
    return figures.filter("postings > 0").select("country", F.floor(F.col("month") / 12).cast("int").alias("year"),
                                                 (F.col("month") % 12 + 1).cast("int").alias("month"), "postings", "jobs")
