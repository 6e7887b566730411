"""Readers for the raw inputs: the posting feed and the request tables.

Every reader applies the declared schema instead of inferring one, so a file with a
drifting type fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schema

POSTINGS = "job_postings"
WITHDRAWALS = "posting_withdrawals"
MARKET_REQUESTS = "market_requests"
SIMILARITY_PROBES = "similarity_probes"
MEMBER_REMOVALS = "member_removals"
SALARY_TERMS = "salary_terms"
EXCHANGE_RATES = "exchange_rates"
SAVED_SEARCHES = "saved_searches"

# What a counter means where a feed has no such column.
COUNTER_DEFAULTS = {"job_count": 1, "skill_count": 0, "benefit_count": 0}


def table_path(data_dir: str, table: str) -> str:
    """Location of one input table inside a folder of Parquet inputs."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read a posting feed (file or folder of Parquet) with the declared raw schema.

    A feed delivered without a counter column gets the counter's default, while an
    explicit null stays null; the two are told apart from the file schema.
    """
    return _with_defaults(spark.read.schema(schema.RAW_POSTINGS).parquet(path), spark, path)


def _with_defaults(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    present = set(spark.read.parquet(path).columns)
    return rows.withColumns({c: F.lit(n).cast("int") for c, n in COUNTER_DEFAULTS.items() if c not in present})


def stream_glob(path: str) -> str:
    """A file stream source watches a folder or a glob; a single file becomes a one-file glob."""
    if path.endswith(".parquet"):
        head, _, tail = path.rpartition("/")
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, table_schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as an unbounded stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(table_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def read_postings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The posting feed as an unbounded stream of Parquet files, at least one of which has arrived.

    As in ``read_postings``, counter columns that the files lack get their defaults.
    """
    return _with_defaults(read_stream(spark, path, schema.RAW_POSTINGS, max_files_per_trigger), spark, path)


def read_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.WITHDRAWALS).parquet(path)


def read_market_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.MARKET_REQUESTS).parquet(path)


def read_similarity_probes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.SIMILARITY_PROBES).parquet(path)


def read_member_removals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.MEMBER_REMOVALS).parquet(path)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def micros_after_midnight(ts: Column, day: Column) -> Column:
    """Microseconds from the start of ``day`` (midnight UTC) to ``ts``."""
    return F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(86_400_000_000)
