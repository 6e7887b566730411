"""Conform and validate the raw posting feed.

The feed repeats postings: exact re-sends and re-sends that differ. Postings delivered
once, told by counting keys, are judged where they are read. For the others the plan is
skew-safe even if a posting is re-sent billions of times: the wide description is replaced
by a SHA-256 digest, identical copies collapse in a map-side partial aggregate over
the whole row, and only the few distinct versions per posting are shuffled by
``source_job_id``. Every rule is evaluated once per distinct version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens import schema
from hirelens.functions import columns as C

MANDATORY = [
    "source_job_id", "posted_date", "country", "city", "company_name", "job_title", "experience_text",
    "qualification_name", "work_type_name", "preference_name", "portal_name",
]

STAGED_COLUMNS = schema.STAGED_POSTINGS.fieldNames()
# Up to so many keys of postings are broadcast; more are joined by shuffle.
BROADCAST_KEYS = 2_000_000
RAW_COLUMNS = [c for c in schema.RAW_POSTINGS.fieldNames() if c != "description"]


def _rule(cond: Column, reason: str) -> Column:
    return F.when(cond, F.lit(reason))


def row_reasons(min_value: Column, max_value: Column) -> Column:
    """Every reason a single raw row is rejected, as an array (empty when it passes).

    A rule with a null operand passes; an unparsable salary counts as null for the
    range rules and is reported under its own reason.
    """
    reasons = [_rule(F.col(c).isNull(), f"null:{c}") for c in MANDATORY]
    for name, value in (("min_salary", min_value), ("max_salary", max_value)):
        reasons.append(_rule(F.col(name).isNotNull() & value.isNull(), f"salary:{name}"))
    reasons += [
        _rule(F.year("posted_date") < 2000, "rule:year"),
        _rule(~F.col("latitude").between(-90, 90), "rule:latitude"),
        _rule(~F.col("longitude").between(-180, 180), "rule:longitude"),
        _rule(F.col("min_years") < 0, "rule:min_years"),
        _rule(F.col("max_years") < F.col("min_years"), "rule:max_years"),
        _rule(min_value < 0, "rule:min_salary"),
        _rule(max_value < min_value, "rule:max_salary"),
        _rule(F.col("job_count") < 1, "rule:job_count"),
    ]
    return F.array_compact(F.array(*reasons))


def version_hash() -> Column:
    """A hash that tells apart different rows of one posting and arrival, the description given by its digest.

    Values are hashed with their names, so a value that moves to another column counts as a change.
    """
    named = F.struct(*[c for c in RAW_COLUMNS if c not in ("source_job_id", "ingested_at")], "description_digest")
    return F.xxhash64(F.to_json(named))


def distinct_versions(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per distinct raw row (of each ``within``), with its number of copies.

    Rows compare on every column; the description is compared through its
    SHA-256 digest so the long text never enters a shuffle.
    """
    slim = raw.select(*within, *RAW_COLUMNS, F.sha2(F.col("description"), 256).alias("description_digest"))
    return slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("copies"))


def _conformed(versions: DataFrame) -> DataFrame:
    """Versions with their conformed values and the rules that each breaks by itself."""
    min_value = C.salary_value(F.col("min_salary"))
    max_value = C.salary_value(F.col("max_salary"))
    return (versions
            .withColumn("reasons", row_reasons(min_value, max_value))
            .withColumn("min_salary_value", min_value)
            .withColumn("max_salary_value", max_value))


def conformed_versions(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct versions with their conformed values and the rules that each breaks by itself."""
    return _conformed(distinct_versions(raw, within))


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """Keys to join with, marked to be sent to every task unless they are too many."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _resent(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys of postings delivered more than once, named ``_<key>``."""
    resent = (raw.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.count(F.lit(1)).alias("_rows"))
              .filter("_rows > 1").drop("_rows"))
    return broadcast_if_few(resent)


def checked_versions(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Conformed versions, accepted if they break no rule and have no sibling versions.

    ``within`` names columns that tell batches apart, each of which is judged on its own.
    Only rows of postings delivered more than once are moved to be compared.
    """
    key = [*within, "source_job_id"]
    resent = _resent(raw, key)
    same = [raw[c].eqNullSafe(resent[f"_{c}"]) for c in key]
    columns = [*within, *RAW_COLUMNS]
    once = raw.join(resent, same, "left_anti").select(*columns, F.lit(1).cast("long").alias("versions"))
    compared = (distinct_versions(raw.join(resent, same, "left_semi"), within)
                .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(*key))))
    return (_conformed(once.unionByName(compared.select(*columns, "versions")))
            .withColumn("accepted", (F.col("versions") == 1) & (F.size("reasons") == 0)))


def staged_rows(checked: DataFrame, keep_declared_counts: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Accepted versions as clean staging rows (the valid postings), with any ``extra`` columns."""
    cols = [F.col(c) for c in extra]
    for c in STAGED_COLUMNS:
        if c in ("min_salary", "max_salary"):
            cols.append(F.col(f"{c}_value").alias(c))
        elif c in ("skills", "benefits"):
            cols.append(C.clean_members(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if keep_declared_counts:
        cols += [F.col("skill_count").alias("declared_skill_count"),
                 F.col("benefit_count").alias("declared_benefit_count")]
    return checked.filter("accepted").select(*cols)


def rejected_reasons(checked: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per rejected posting and reason, over all of its versions."""
    reasons = checked.filter(~F.col("accepted")).select(
        *within, "source_job_id",
        F.explode(F.when(F.col("versions") > 1, F.array_append("reasons", F.lit("conflicting_copies")))
                  .otherwise(F.col("reasons"))).alias("reason"))
    return reasons.distinct()


def valid_postings(raw: DataFrame) -> DataFrame:
    """One clean staging row per accepted source posting."""
    return staged_rows(checked_versions(raw))


def posting_quarantine(raw: DataFrame) -> DataFrame:
    """Every rejected source posting with each reason it fails."""
    return rejected_reasons(checked_versions(raw))


def conform_salary_text(raw: DataFrame) -> DataFrame:
    """Each distinct non-null salary text with its decimal value and whether it is accepted."""
    texts = (raw.select(F.explode(F.array("min_salary", "max_salary")).alias("raw_text"))
             .filter(F.col("raw_text").isNotNull()).distinct())
    value = C.salary_value(F.col("raw_text"))
    return texts.select("raw_text", value.alias("value"), value.isNotNull().alias("accepted"))


def duplicate_source_keys(raw: DataFrame) -> DataFrame:
    """Source postings delivered more than once: copies, distinct versions, first and last arrival."""
    versions = distinct_versions(raw)
    return (versions.groupBy("source_job_id")
            .agg(F.sum("copies").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("ingested_at").alias("first_seen"),
                 F.max("ingested_at").alias("last_seen"))
            .filter(F.col("copies") > 1))
