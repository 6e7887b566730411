"""Keep all fourteen warehouse tables current while postings and withdrawals arrive as streams.

Each micro-batch brings the postings whose earliest valid arrival changed. Every change is a
new version of its posting with a fact id above all earlier ones, and its fact row, links and
new members are appended as one batch of the tables. The batch counts once it stands in the
``_done`` log, so a batch repeated after a failure is skipped or written again under a new
name, and nothing is counted twice.

Readers take the latest version of each posting. Its withdrawals, tracked by a second stream,
take the fact row and its links away; members stay as long as a kept posting names them. Places,
companies and experience texts show the attributes of the lowest source id among those postings,
whichever batch brought it, as in a load of the whole feed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from hirelens.operators import append
from hirelens.operators import dimensions as D
from hirelens.operators import fact as FT
from hirelens.operators import validate as V
from hirelens.schema import FOREIGN_KEYS, RAW_POSTINGS, SALARY, WAREHOUSE_TABLES
from hirelens.streaming import ingest
from hirelens.warehouse import Warehouse

VERSIONS = StructType([
    StructField("source_job_id", LongType()), StructField("fact_job_id", LongType()),
    StructField("ingested_at", TimestampType()), StructField("accepted", BooleanType())])
# Members whose attributes can differ between postings, and what they are known by.
DESCRIBED = {
    "dim_location": (D.location_members, ["country", "city"]),
    "dim_company": (D.company_members, ["company_name"]),
    "dim_experience": (D.experience_members, ["experience_text"]),
}


def _versions(changes: DataFrame) -> DataFrame:
    """Changed postings as checked rows; two different earliest arrivals withdraw a posting's acceptance."""
    return changes.select(
        "source_job_id", "lo.r.raw.*", F.col("lo.r.min_salary").alias("min_salary_value"),
        F.col("lo.r.max_salary").alias("max_salary_value"), (F.col("lo.r") == F.col("hi.r")).alias("accepted"))


def _load_changes(root: str) -> Callable[[DataFrame, int], None]:
    def load(changes: DataFrame, batch_id: int) -> None:
        spark, label = changes.sparkSession, str(batch_id)
        done = append.committed_batches(spark, root)
        if any(r.batch == label for r in done):
            return
        start = 0
        if done:
            known = append.read_batches(spark, root, "versions", VERSIONS, done)
            start = known.agg(F.coalesce(F.max("fact_job_id"), F.lit(0))).first()[0]
        folder = f"{label}-{uuid.uuid4().hex[:8]}"
        # Written first, so the stream's state is read once for all tables.
        arrived = f"{root}/changes/batch={folder}"
        _versions(changes).write.parquet(arrived)
        numbered = FT.key_postings(spark.read.schema(_versions(changes).schema).parquet(arrived), F.lit(start))
        written = f"{root}/versions/batch={folder}"
        numbered.write.parquet(written)
        versions = spark.read.schema(numbered.schema).parquet(written)
        keyed = V.staged_rows(versions, extra=["fact_job_id"])
        append.write_batch_tables(keyed, append.current_tables(spark, root, done), root, folder)
        append.commit_batch(spark, root, label, folder)

    return load


def load_streams(postings: DataFrame, withdrawals: DataFrame | None, out_path: str, available_now: bool = True) -> None:
    """Run (or resume) both streams, or postings alone; tables, state and quarantine live below ``out_path``."""
    conformed = ingest.conformed_stream(postings)
    gone = [] if withdrawals is None else [ingest.track_withdrawals(withdrawals, out_path, available_now)]
    ingest.await_queries(
        ingest.start_query(ingest.first_valid_arrival(conformed), _load_changes(f"{out_path}/tables"),
                           f"{out_path}/_checkpoint/tables", available_now=available_now),
        ingest.quarantine_rejected(conformed, out_path, available_now), *gone)


def _kept_versions(spark: SparkSession, root: str, done: list[Row]) -> DataFrame:
    """The latest version of each posting, unless two different rows share its earliest arrival."""
    latest = F.max(F.struct("fact_job_id", "ingested_at", "accepted")).alias("v")
    return (append.read_batches(spark, root, "versions", VERSIONS, done).groupBy("source_job_id").agg(latest)
            .select("source_job_id", "v.*").filter("accepted"))


def kept_postings(spark: SparkSession, out_path: str) -> DataFrame:
    """Each posting's valid row with the earliest arrival, as loaded so far, withdrawn or not."""
    root = f"{out_path}/tables"
    done = append.committed_batches(spark, root)
    columns = [*RAW_POSTINGS.fields, *VERSIONS.fields[1:2], VERSIONS["accepted"],
               *[StructField(f"{c}_value", SALARY) for c in ("min_salary", "max_salary")]]
    versions = append.read_batches(spark, root, "versions", StructType(columns), done)
    current = versions.join(_kept_versions(spark, root, done).select("fact_job_id"), "fact_job_id", "left_semi")
    return V.staged_rows(current)


def streamed_warehouse(spark: SparkSession, out_path: str) -> Warehouse:
    """The warehouse as of the batches loaded so far; at least one must have been."""
    root = f"{out_path}/tables"
    done = append.committed_batches(spark, root)
    tables = append.current_tables(spark, root, done)
    kept = _kept_versions(spark, root, done)
    live = ingest.not_withdrawn(kept, out_path).select("fact_job_id")
    current = {}
    for child, column, parent, key in FOREIGN_KEYS.values():
        if parent != "fact_job_posting":
            named = tables[child].join(kept, "fact_job_id", "left_semi").select(F.col(column).alias(key))
            current[parent] = tables[parent].join(named, key, "left_semi")
    columns = {f.name: f for f in RAW_POSTINGS.fields}
    named_by = [c for table in DESCRIBED for c in WAREHOUSE_TABLES[table].fieldNames() if c in columns]
    postings = StructType([*VERSIONS.fields[:2], *[columns[c] for c in named_by]])
    postings = append.read_batches(spark, root, "versions", postings, done).join(kept.select("fact_job_id"), "fact_job_id", "left_semi")
    for table, (members, key) in DESCRIBED.items():
        ids = current[table].select(current[table].columns[0], *key)
        current[table] = ids.join(members(postings), key).select(*current[table].columns)
    for table in ("fact_job_posting", "bridge_job_skill", "bridge_job_benefit"):
        current[table] = tables[table].join(live, "fact_job_id", "left_semi")
    return Warehouse(current, None, root)
