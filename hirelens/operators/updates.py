"""Deliveries whose re-sent postings replace what is stored, whatever order they come in.

A version is a distinct row that breaks no rule. Every version is kept, since a later delivery
may bring an older one, or one that contradicts another of the same arrival time; neither of
those counts then. Of the others, the latest arrival is the posting's current version.

A delivery looks only at the postings that it names. For each whose versions changed it writes a
new fact row and new links under the old ``fact_job_id``, in a folder of its own. Readers take a
posting's rows from the last delivery that changed it, so no file is ever overwritten. One
delivery runs at a time; one that stopped half-way is not in the log and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from hirelens import schema
from hirelens.operators import append
from hirelens.operators import validate as V
from hirelens.operators.keys import number_rows
from hirelens.session import fresh_folder
from hirelens.warehouse import FACT_READ_SCHEMA, Warehouse

HISTORY = ["source_job_id", "first_ingested_at", "ingested_at", "updates"]
SHOWN = ["posted_date", "company_name", "portal_name", "min_salary", "max_salary", "job_count", "skills", "benefits"]

_STAGED = StructType([StructField(f.name, f.dataType) for f in schema.STAGED_POSTINGS])
_VERSIONS = StructType([StructField("version", LongType()), *_STAGED])
_KEYS = StructType([StructField("source_job_id", LongType()), StructField("fact_job_id", LongType())])
_POSTINGS = StructType([*_KEYS, StructField("first_ingested_at", TimestampType()), StructField("updates", LongType()),
                        StructField("current", _STAGED)])
_QUARANTINE = StructType([StructField("source_job_id", LongType()), StructField("ingested_at", TimestampType()),
                          StructField("reason", StringType())])


def resolve(versions: DataFrame) -> DataFrame:
    """(source_job_id, first_ingested_at, updates, current) of each posting with an undisputed version."""
    row = F.struct(*_STAGED.fieldNames())
    undisputed = (versions.groupBy("source_job_id", "ingested_at")
                  .agg(F.count(F.lit(1)).alias("_n"), F.first(row).alias("_row")).filter("_n = 1"))
    return undisputed.groupBy("source_job_id").agg(
        F.min("ingested_at").alias("first_ingested_at"), (F.count(F.lit(1)) - 1).alias("updates"),
        F.max_by("_row", "ingested_at").alias("current"))


def apply_delivery(delivery: DataFrame, root: str, label: str) -> bool:
    """Apply one delivery of raw postings to the warehouse at ``root``; False if ``label`` was applied before.

    The first delivery creates the warehouse. Rows that break a rule go to the quarantine with
    their reasons and leave their posting as it was. New dimension members get new ids, known ones
    keep theirs. A posting whose versions all contradict each other disappears until another comes.
    """
    spark = delivery.sparkSession
    done = append.committed_batches(spark, root)
    if any(r.batch == label for r in done):
        return False
    # Folder names sort in the order of deliveries.
    folder = f"{len(done):08d}-{uuid.uuid4().hex[:8]}"

    def write(rows: DataFrame, name: str, columns: StructType) -> DataFrame:
        path = f"{root}/{name}/batch={folder}"
        rows.select(*columns.fieldNames()).write.mode("errorifexists").parquet(path)
        return spark.read.schema(columns).parquet(path)

    def with_stored(rows: DataFrame, name: str, columns: StructType) -> DataFrame:
        return rows.unionByName(append.read_batches(spark, root, name, columns, done).drop("batch")) if done else rows

    checked = V.conformed_versions(delivery).withColumn("accepted", F.size("reasons") == 0).withColumn("version", V.version_hash())
    checked_path = fresh_folder(spark, "checked_delivery")
    checked.write.parquet(checked_path)
    checked = spark.read.schema(checked.schema).parquet(checked_path)
    write(checked.withColumn("reason", F.explode("reasons")), "posting_quarantine", _QUARANTINE)

    arrived = V.staged_rows(checked, extra=["version"])
    if done:
        same = ["source_job_id", "ingested_at", "version"]
        arrived = arrived.join(append.read_batches(spark, root, "versions", _VERSIONS, done).select(*same), same, "left_anti")
    fresh = write(arrived, "versions", _VERSIONS)
    changed = fresh.select("source_job_id").distinct()
    found = resolve(with_stored(fresh, "versions", _VERSIONS).join(changed, "source_job_id", "left_semi"))

    unkeyed, start = found.select("source_job_id"), 0
    if done:
        keys = append.read_batches(spark, root, "posting_keys", _KEYS, done)
        unkeyed = unkeyed.join(keys, "source_job_id", "left_anti")
        start = keys.agg(F.coalesce(F.max("fact_job_id"), F.lit(0))).first()[0]
    new_keys = write(number_rows(unkeyed, ["source_job_id"], "fact_job_id", start, id_type="long"), "posting_keys", _KEYS)
    postings = write(changed.join(with_stored(new_keys, "posting_keys", _KEYS), "source_job_id")
                     .join(found, "source_job_id", "left"), "postings", _POSTINGS)
    append.write_batch_tables(postings.filter("current is not null").select("fact_job_id", "current.*"),
                              append.current_tables(spark, root, done), root, folder)
    append.commit_batch(spark, root, label, folder)
    return True


def _last_changes(spark: SparkSession, root: str, done: list[Row]) -> DataFrame:
    """The last delivery that changed each posting."""
    postings = append.read_batches(spark, root, "postings", _POSTINGS, done)
    return postings.groupBy("fact_job_id").agg(F.max("batch").alias("batch"))


def current_postings(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every posting, with its key, first arrival and number of updates."""
    done = append.committed_batches(spark, root)
    postings = append.read_batches(spark, root, "postings", _POSTINGS, done)
    return (postings.join(_last_changes(spark, root, done), ["fact_job_id", "batch"]).filter("current is not null")
            .select("fact_job_id", "first_ingested_at", "updates", "current.*"))


def updated_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse tables after all deliveries applied so far."""
    done = append.committed_batches(spark, root)
    last, tables = _last_changes(spark, root, done), append.current_tables(spark, root, done)
    for name in ("fact_job_posting", "bridge_job_skill", "bridge_job_benefit"):
        columns = FACT_READ_SCHEMA if name == "fact_job_posting" else schema.WAREHOUSE_TABLES[name]
        rows = append.read_batches(spark, root, name, columns, done)
        tables[name] = rows.join(last, ["fact_job_id", "batch"], "left_semi").select(*columns.fieldNames())
    return Warehouse(tables)
