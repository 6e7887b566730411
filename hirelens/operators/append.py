"""Loading into a growing warehouse batch by batch, so that replays and restarts change nothing.

Every batch's new rows of each table lie in a folder of their own, and a row naming that folder is
added to the ``_done`` log last; readers see committed batches only. A batch already in the log
is skipped, and an interrupted one is redone in a fresh folder, so nothing is ever overwritten.

* ``append_batch`` loads one batch, such as the latest month;
* ``load_months`` loads a whole feed into a new warehouse as if month by month, but all months in
  one pass: a posting counts in the first month in which it is valid, and the ids of postings
  and members grow from month to month. ``append_batch`` goes on from there;
* ``compact`` stores the tables anew in few files; either way to load goes on from there too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelens import schema
from hirelens.functions import columns as C
from hirelens.operators import dimensions as D
from hirelens.operators import fact as FT
from hirelens.operators import validate as V
from hirelens.operators.dimensions import new_members
from hirelens.operators.keys import number_rows
from hirelens.session import fresh_folder
from hirelens.warehouse import FACT_READ_SCHEMA, STAGING_SCHEMA, build_tables, in_parallel, write_table

# The batch that loaded a row, kept with postings.
LOAD = StructField("load_batch", StringType())
# Full size of a merged file.
FILE_BYTES = 128 << 20
DONE = StructType([StructField("batch", StringType(), False), StructField("folder", StringType(), False)])


def _write_months(rows: DataFrame, root: str, name: str, token: str) -> None:
    """Write the rows of many loads at once, each load to its own folder."""
    by = ["batch", "posting_year"] if name == "fact_job_posting" else ["batch"]
    rows = rows.withColumn("batch", F.concat("load_batch", F.lit(f"-{token}")))
    kept = ["load_batch"] if name in ("fact_job_posting", "staging") else []
    rows = rows.select(*[c for c in rows.columns if c != "load_batch"], *kept)
    rows.repartition(*by).write.partitionBy(*by).mode("errorifexists").parquet(f"{root}/{name}")


def load_months(raw: DataFrame, root: str) -> None:
    """Load a whole feed into a new warehouse at ``root``, giving what monthly loads in order give."""
    spark, token = raw.sparkSession, uuid.uuid4().hex[:8]
    batch = ["load_batch"]
    monthly = raw.withColumn("load_batch", C.utc_month_start(F.col("ingested_at")).cast("string"))
    checked_path = fresh_folder(spark, "checked_months")
    checked = V.checked_versions(monthly, batch)
    checked.write.parquet(checked_path)
    checked = spark.read.schema(checked.schema).parquet(checked_path)
    first = Window.partitionBy("source_job_id").orderBy("load_batch")
    staged = (V.staged_rows(checked, keep_declared_counts=True, extra=batch)
              .withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n"))
    keyed = number_rows(staged, ["source_job_id"], "fact_job_id", id_type="long", major="load_batch")
    in_parallel({"quarantine": lambda: _write_months(V.rejected_reasons(checked, batch), root, "posting_quarantine", token),
                 "staging": lambda: _write_months(keyed, root, "staging", token)})
    keyed = spark.read.schema(StructType([*STAGING_SCHEMA.fields, LOAD])).parquet(f"{root}/staging")

    def write_members(name: str, members: DataFrame) -> DataFrame:
        _write_months(members, root, name, token)
        return spark.read.schema(schema.WAREHOUSE_TABLES[name]).parquet(f"{root}/{name}")

    tables = build_tables(keyed, write_members)
    in_parallel({name: (lambda n=name: _write_months(tables[n], root, n, token))
                 for name in ("fact_job_posting", "bridge_job_skill", "bridge_job_benefit")})
    # One row per month, whether or not a posting of it was new.
    (checked.select(F.col("load_batch").alias("batch")).distinct().withColumn("folder", F.concat("batch", F.lit(f"-{token}")))
     .coalesce(1).write.parquet(f"{root}/_done"))


def committed_batches(spark: SparkSession, root: str) -> list[Row]:
    """The log of loaded batches: one small row (batch, folder) each."""
    try:
        return spark.read.schema(DONE).parquet(f"{root}/_done").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_batches(spark: SparkSession, root: str, name: str, columns: StructType, done: list[Row]) -> DataFrame:
    """The committed batches of one table as a single relation, with the ``batch`` folder of each row."""
    with_batch = StructType([*columns.fields, StructField("batch", StringType())])
    rows = spark.read.schema(with_batch).parquet(f"{root}/{name}")
    return rows.filter(F.col("batch").isin([r.folder for r in done]))


def current_tables(spark: SparkSession, root: str, done: list[Row]) -> dict[str, DataFrame]:
    """All warehouse tables as of the committed batches; empty before the first one."""
    schemas = {**schema.WAREHOUSE_TABLES, "fact_job_posting": FACT_READ_SCHEMA}
    return {n: read_batches(spark, root, n, s, done).drop("batch") for n, s in schemas.items()} if done else {}


def write_batch_tables(keyed: DataFrame, existing: dict[str, DataFrame], root: str, folder: str) -> None:
    """Write the new members, fact rows and links of one batch of keyed postings."""
    spark = keyed.sparkSession
    builders = {
        "dim_time": lambda: new_members(D.build_dim_time(keyed), existing.get("dim_time"), ["time_id"]),
        "dim_location": lambda: D.build_dim_location(keyed, existing.get("dim_location")),
        "dim_company": lambda: D.build_dim_company(keyed, existing.get("dim_company")),
        "dim_job": lambda: D.build_dim_job(keyed, existing.get("dim_job")),
        "dim_experience": lambda: D.build_dim_experience(keyed, existing.get("dim_experience")),
    }
    for dimension, (table, _, _) in schema.NAME_DIMENSIONS.items():
        builders[table] = (lambda d=dimension, t=table: D.build_name_dimension(keyed, d, existing.get(t)))

    def write_members(table: str) -> DataFrame:
        path = write_table(builders[table](), root, table, folder)
        fresh = spark.read.schema(schema.WAREHOUSE_TABLES[table]).parquet(path)
        return fresh.unionByName(existing[table]) if existing else fresh

    dims = in_parallel({t: (lambda t=t: write_members(t)) for t in builders})
    in_parallel({
        "fact": lambda: write_table(FT.build_fact(keyed, dims), root, "fact_job_posting", folder),
        "skills": lambda: write_table(FT.build_bridge(keyed, dims["dim_skill"], "skill"), root, "bridge_job_skill",
                                      folder),
        "benefits": lambda: write_table(FT.build_bridge(keyed, dims["dim_benefit"], "benefit"), root,
                                        "bridge_job_benefit", folder),
    })


def commit_batch(spark: SparkSession, root: str, label: str, folder: str) -> None:
    spark.createDataFrame([(label, folder)], DONE).coalesce(1).write.mode("append").parquet(f"{root}/_done")


def append_batch(spark: SparkSession, batch: DataFrame, root: str, label: str) -> bool:
    """Load one raw batch into the warehouse at ``root``; False when it was already loaded."""
    done = committed_batches(spark, root)
    if any(r.batch == label for r in done):
        return False
    current = current_tables(spark, root, done)
    folder = f"{label}-{uuid.uuid4().hex[:8]}"
    checked = V.checked_versions(batch)
    V.rejected_reasons(checked).write.mode("errorifexists").parquet(f"{root}/posting_quarantine/batch={folder}")
    staged, start = V.staged_rows(checked, keep_declared_counts=True).withColumn("load_batch", F.lit(label)), 0
    if current:
        staged = staged.join(current["fact_job_posting"].select("source_job_id"), "source_job_id", "left_anti")
        start = current["fact_job_posting"].agg(F.coalesce(F.max("fact_job_id"), F.lit(0))).first()[0]
    staging = f"{root}/staging/batch={folder}"
    FT.key_postings(staged, F.lit(start)).write.mode("errorifexists").parquet(staging)
    write_batch_tables(spark.read.schema(StructType([*STAGING_SCHEMA.fields, LOAD])).parquet(staging), current, root, folder)
    commit_batch(spark, root, label, folder)
    return True


def loaded_postings(spark: SparkSession, root: str) -> DataFrame:
    """(source_job_id, load_month, fact_job_id) of every posting loaded in monthly batches."""
    facts = StructType([*FACT_READ_SCHEMA.fields, LOAD])
    return (read_batches(spark, root, "fact_job_posting", facts, committed_batches(spark, root))
            .select("source_job_id", F.to_date("load_batch").alias("load_month"), "fact_job_id"))


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of the data files below a folder; their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .load(path).select("path", "length"))


def compact(spark: SparkSession, root: str, target: str) -> None:
    """Store the committed tables of ``root`` anew at ``target``, in one file per full or last 128 MB.

    The fact has such files for each posting year. The log moves along, so loads go on at ``target``.
    """
    done = committed_batches(spark, root)
    folder = f"merged-{uuid.uuid4().hex[:8]}"
    schemas = {**schema.WAREHOUSE_TABLES, "fact_job_posting": StructType([*FACT_READ_SCHEMA.fields, LOAD])}

    def merge(name: str) -> None:
        rows = read_batches(spark, root, name, schemas[name], done).drop("batch")
        size = stored_files(spark, f"{root}/{name}")
        if name != "fact_job_posting":
            total = size.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
            order = list(reversed(rows.columns[:2])) if name.startswith("bridge_") else rows.columns[:1]
            parts = 1 + total // FILE_BYTES
            rows = rows.coalesce(1) if parts == 1 else rows.repartitionByRange(int(parts), *order)
            rows.sortWithinPartitions(*order).write.parquet(f"{target}/{name}/batch={folder}")
            return
        year = F.regexp_extract("path", r"posting_year=(\d+)", 1).cast("int")
        parts = size.groupBy(year.alias("posting_year")).agg(F.floor(1 + F.sum("length") / FILE_BYTES).alias("_parts"))
        # A year's postings are dealt by day, which keeps days together.
        rows = rows.join(F.broadcast(parts), "posting_year").withColumn("_part", F.pmod(F.hash("time_id"), F.col("_parts")))
        (rows.repartition("posting_year", "_part").sortWithinPartitions("posting_year", "time_id", "location_id").drop("_part", "_parts")
         .write.partitionBy("posting_year").parquet(f"{target}/{name}/batch={folder}"))

    in_parallel({name: (lambda n=name: merge(n)) for name in schemas})
    spark.createDataFrame([(r.batch, folder) for r in done], DONE).coalesce(1).write.parquet(f"{target}/_done")


def table_files(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, rows, files) of the committed tables."""
    done = committed_batches(spark, root)
    out = None
    for name, table in current_tables(spark, root, done).items():
        one = table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(stored_files(spark, f"{root}/{name}").count()).alias("files"))
        out = one if out is None else out.unionByName(one)
    return out
