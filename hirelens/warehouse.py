"""The warehouse: fourteen tables on Parquet, loaded from the posting feed.

``load_warehouse`` runs the whole load as a sequence of written stages. Each stage
is read back before the next one, which cuts lineage (a lost executor recomputes
one stage, not the whole load) and gives the planner exact file sizes for its
broadcast decisions. Layout follows the access paths the model indexes:

* the fact is partitioned by posting year and sorted by (time, location) inside it;
* bridges are sorted by member, so a lookup by skill or benefit skips row groups;
* dimensions are small single files.

Nothing is ever deleted: every run writes below a folder that must not exist yet.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hirelens import schema
from hirelens.functions import columns as C
from hirelens.operators import dimensions as D
from hirelens.operators import fact as FT
from hirelens.operators import validate as V
from hirelens.sources import feed

FACT_READ_SCHEMA = StructType(schema.FACT.fields + [StructField("posting_year", IntegerType(), True)])
STAGING_SCHEMA = StructType(
    schema.STAGED_POSTINGS.fields
    + [StructField("declared_skill_count", IntegerType(), True),
       StructField("declared_benefit_count", IntegerType(), True),
       StructField("fact_job_id", LongType(), False)])

ATTRIBUTE_OWNERS = {
    "dim_location": ["country", "city", "latitude", "longitude"],
    "dim_company": ["company_name", "company_size", "industry", "sector", "website", "ticker"],
    "dim_job": ["job_title", "role"],
    "dim_experience": ["experience_text", "min_years", "max_years", "experience_band"],
    "dim_qualification": ["qualification_name"],
    "dim_work_type": ["work_type_name"],
    "dim_preference": ["preference_name"],
    "dim_portal": ["portal_name"],
    "dim_time": ["full_date", "posted_date"],
}
TIME_PARTS = ["year", "quarter", "month", "day"]


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A frozen bundle of the warehouse tables (and the staged postings they came from)."""

    tables: dict[str, DataFrame]
    staged: DataFrame | None = None
    path: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def spark(self) -> SparkSession:
        return self.tables["fact_job_posting"].sparkSession

    def replace(self, **tables: DataFrame) -> "Warehouse":
        return dataclasses.replace(self, tables={**self.tables, **tables})

    def star(self, *attrs: str) -> DataFrame:
        """The fact joined to only the dimensions that own ``attrs``.

        Keys are mandatory, so inner joins lose no fact row. Year, quarter, month and
        day decode from the yyyyMMdd time key without a join. Adds ``avg_salary``
        (exact decimal midpoint) and ``jobs`` (openings, null counting one).
        """
        f = self.tables["fact_job_posting"]
        wanted = set(attrs)
        for table, owned in ATTRIBUTE_OWNERS.items():
            needed = [a for a in owned if a in wanted]
            if not needed:
                continue
            dim = self.tables[table]
            id_col = dim.columns[0]
            if table == "dim_time":
                dim = dim.withColumn("posted_date", F.col("full_date"))
            cols = [c for c in needed if c in dim.columns]
            f = f.join(dim.select(id_col, *cols), id_col, "inner")
        parts = D.time_parts_from_key(F.col("time_id"))
        for part in TIME_PARTS:
            if part in wanted:
                f = f.withColumn(part, parts[part])
        return (f.withColumn("avg_salary", C.midpoint(F.col("min_salary"), F.col("max_salary")))
                 .withColumn("jobs", C.jobs(F.col("job_count"))))

    def members(self, bridge: str, *attrs: str) -> DataFrame:
        """Postings expanded to one row per skill or benefit, with the member name and ``attrs``."""
        dimension = "skill" if bridge == "bridge_job_skill" else "benefit"
        table, id_col, name_col = schema.NAME_DIMENSIONS[dimension]
        links = self.tables[bridge].join(self.tables[table], id_col, "inner")
        return self.star(*attrs).join(links, "fact_job_id", "inner")

    def counts(self) -> DataFrame:
        """One row per warehouse table with its row count."""
        spark = self.spark
        parts = [self.tables[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
                 for t in schema.WAREHOUSE_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("table_name", F.col("rows").cast("long"))


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None,
           sort_by: list[str] | None = None) -> None:
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, root: str, name: str, batch: str | None = None, dealt: bool = False) -> str:
    """Write one warehouse table, or one batch of it, in its layout; returns its folder.

    Rows that come from a stored table are ``dealt`` already: they are sorted where they are read.
    """
    path = f"{root}/{name}" + (f"/batch={batch}" if batch else "")
    if name == "fact_job_posting":
        if "posting_year" not in df.columns:
            df = df.withColumn("posting_year", F.floor(F.col("time_id") / 10000).cast("int"))
        # Ranges split a dominant year over many tasks and keep days and places together.
        df = df if dealt else df.repartitionByRange("posting_year", "time_id", "location_id", "fact_job_id")
        _write(df, path, ["posting_year"], ["posting_year", "time_id", "location_id"])
    elif name.startswith("bridge_"):
        member = df.columns[1]
        df = df if dealt else df.repartitionByRange(member, "fact_job_id")
        _write(df, path, sort_by=[member, "fact_job_id"])
    else:
        _write(df, path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table back with its declared schema."""
    if name == "fact_job_posting":
        return spark.read.schema(FACT_READ_SCHEMA).parquet(f"{root}/{name}")
    return spark.read.schema(schema.WAREHOUSE_TABLES[name]).parquet(f"{root}/{name}")


def write_warehouse(wh: Warehouse, root: str) -> Warehouse:
    """Write all fourteen tables below ``root`` and return the warehouse read back."""
    for name in schema.WAREHOUSE_TABLES:
        write_table(wh[name], root, name)
    return read_warehouse(wh.spark, root)


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Read the fourteen tables (and the keyed staging, when the load wrote one)."""
    tables = {name: read_table(spark, root, name) for name in schema.WAREHOUSE_TABLES}
    try:
        staged = spark.read.schema(STAGING_SCHEMA).parquet(f"{root}/staging")
    except AnalysisException:
        staged = None
    return Warehouse(tables, staged, root)


def build_tables(keyed: DataFrame, write_dim=None) -> dict[str, DataFrame]:
    """Build the eleven dimensions, the fact and the bridges from keyed staged postings.

    ``write_dim`` (name, df) -> df lets the caller materialize each dimension before
    the fact is resolved against it; the dimensions are independent, so they are
    submitted as concurrent Spark jobs.
    """
    materialize = write_dim or (lambda name, df: df)
    builders = {
        "dim_time": lambda: D.build_dim_time(keyed),
        "dim_location": lambda: D.build_dim_location(keyed),
        "dim_company": lambda: D.build_dim_company(keyed),
        "dim_job": lambda: D.build_dim_job(keyed),
        "dim_experience": lambda: D.build_dim_experience(keyed),
    }
    for dimension, (table, _, _) in schema.NAME_DIMENSIONS.items():
        builders[table] = (lambda d=dimension: D.build_name_dimension(keyed, d))
    dims = in_parallel({name: (lambda n=name, b=build: materialize(n, b())) for name, build in builders.items()})
    tables = dict(dims)
    tables["fact_job_posting"] = FT.build_fact(keyed, dims)
    tables["bridge_job_skill"] = FT.build_bridge(keyed, dims["dim_skill"], "skill")
    tables["bridge_job_benefit"] = FT.build_bridge(keyed, dims["dim_benefit"], "benefit")
    return tables


def in_parallel(tasks: dict[str, Callable[[], object]], workers: int = 6) -> dict[str, object]:
    """Run independent driver-side job submissions concurrently (Spark schedules them together)."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def build_in_memory(raw: DataFrame) -> Warehouse:
    """The warehouse as lazy DataFrames over a raw feed, without writing anything."""
    staged = V.staged_rows(V.checked_versions(raw), keep_declared_counts=True)
    keyed = FT.key_postings(staged)
    return Warehouse(build_tables(keyed), keyed, None)


def load_warehouse(spark: SparkSession, feed_path: str, warehouse_path: str) -> Warehouse:
    """Load a whole posting feed into a new warehouse folder.

    Stages: checked versions -> quarantine and keyed
    staging -> eleven dimensions -> fact -> bridges. Returns the tables read back.
    """
    root = warehouse_path.rstrip("/")
    raw = feed.read_postings(spark, feed_path)
    checked_path = f"{root}/_checked"
    checked = V.checked_versions(raw)
    checked.write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.schema(checked.schema).parquet(checked_path)
    staged = V.staged_rows(checked, keep_declared_counts=True)
    in_parallel({
        "quarantine": lambda: V.rejected_reasons(checked).write.mode("errorifexists").parquet(
            f"{root}/posting_quarantine"),
        "staging": lambda: FT.key_postings(staged).write.mode("errorifexists").parquet(f"{root}/staging"),
    })
    keyed = spark.read.schema(STAGING_SCHEMA).parquet(f"{root}/staging")

    def materialize(name: str, df: DataFrame) -> DataFrame:
        write_table(df, root, name)
        return read_table(spark, root, name)

    tables = build_tables(keyed, materialize)
    in_parallel({name: (lambda n=name: write_table(tables[n], root, n))
                 for name in ("fact_job_posting", "bridge_job_skill", "bridge_job_benefit")})
    return read_warehouse(spark, root)
