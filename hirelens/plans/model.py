"""Salary prediction with Spark ML, trained and scored on the warehouse.

The label is a posting's salary midpoint. Features are the experience member's
minimum years (imputed with the training median, and also as a category so the
effect may bend), qualification, role, work type, country, the company member's
industry (one-hot, nulls as their own category, unseen categories kept in a spare
slot) and the skill set (binary bag of skills). Postings whose ``source_job_id`` is
a multiple of five are held out, a rule that does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.skills import posting_skill_lists
from hirelens.session import stored
from hirelens.warehouse import Warehouse

CATEGORIES = ["qualification_name", "role", "work_type_name", "country", "industry", "years_band"]
MISSING = "<none>"


def labelled_postings(wh: Warehouse) -> DataFrame:
    """Valid postings with a midpoint, their features and whether they are held out.

    Stored, since fitting and scoring read them many times.
    """
    p = wh.star("min_years", "qualification_name", "role", "work_type_name", "country", "industry")
    p = p.filter(F.col("avg_salary").isNotNull())
    lists = posting_skill_lists(wh)
    p = p.join(lists, "fact_job_id", "left").withColumn(
        "skills", F.coalesce(F.col("skills"), F.array().cast("array<string>")))
    cats = {c: F.coalesce(F.col(c), F.lit(MISSING)) for c in CATEGORIES if c != "years_band"}
    cats["years_band"] = F.coalesce(F.col("min_years").cast("string"), F.lit(MISSING))
    return stored(p.select(
        "source_job_id",
        F.col("avg_salary").cast("double").alias("label"),
        F.col("min_years").cast("double").alias("min_years"),
        *[v.alias(k) for k, v in cats.items()],
        "skills",
        ((F.col("source_job_id") % 5) == 0).alias("held_out")), "labelled_postings")


# Ridge penalties tried on a split of the training postings (features are not standardized,
# so the penalty acts on the salary scale).
REG_PARAMS = [1.0, 10.0, 100.0, 1000.0]
# The same for the logarithm of pay.
LOG_PENALTIES = [1e-5, 1e-4, 1e-3, 1e-2]


def feature_pipeline(skills: int) -> Pipeline:
    """All features, every one of the ``skills`` known skills included."""
    indexed = [f"{c}_idx" for c in CATEGORIES]
    encoded = [f"{c}_vec" for c in CATEGORIES]
    return Pipeline(stages=[
        Imputer(inputCols=["min_years"], outputCols=["min_years_filled"], strategy="median"),
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        CountVectorizer(inputCol="skills", outputCol="skills_vec", binary=True, minDF=1.0,
                        vocabSize=max(1, skills)),
        VectorAssembler(inputCols=["min_years_filled", *encoded, "skills_vec"], outputCol="features"),
    ])


def fit_salary_model(wh: Warehouse, data: DataFrame | None = None,
                     penalties: list[float] | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training postings; returns the model and the labelled postings, or ``data`` in their place.

    The ridge penalty is chosen on a split of the training postings only (the
    held-out postings never influence the fit): small feeds need a stronger
    penalty against the many sparse skill and role columns than large ones.
    """
    data = labelled_postings(wh) if data is None else data
    features = feature_pipeline(wh["dim_skill"].count()).fit(data.filter(~F.col("held_out")))
    # Read four times by the penalty search: keep it in memory (recomputed if an executor is lost).
    train = features.transform(data.filter(~F.col("held_out"))).select("features", "label").persist()
    regression = LinearRegression(featuresCol="features", labelCol="label", standardization=False)
    grid = ParamGridBuilder().addGrid(regression.regParam, penalties or REG_PARAMS).build()
    search = TrainValidationSplit(estimator=regression, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
                                  parallelism=len(REG_PARAMS),
                                  evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"))
    best = search.fit(train).bestModel
    train.unpersist()
    return PipelineModel(stages=[*features.stages, best]), data


def predict_salary_range(wh: Warehouse, coverage: float = 0.8) -> DataFrame:
    """A range per held-out posting that holds its midpoint with a probability of ``coverage``.

    A model of the logarithm of pay learns from three quarters of the training postings. How far the
    midpoints of the other quarter lie from its predictions gives the range around a new one: those
    postings are as new to the model as the held-out ones, so the range holds as often for both.
    """
    labelled = labelled_postings(wh)
    # A midpoint of 0 has no logarithm; a cent stands for it.
    logs = labelled.withColumn("pay", F.col("label")).withColumn("label", F.ln(F.greatest("label", F.lit(0.01))))
    aside = F.pmod(F.xxhash64("source_job_id"), F.lit(4)) == 0
    model, _ = fit_salary_model(wh, logs.withColumn("held_out", F.col("held_out") | aside), LOG_PENALTIES)
    off = model.transform(logs.filter(~F.col("held_out") & aside)).select((F.col("label") - F.col("prediction")).alias("off"))
    tail = (1 - coverage) / 2
    low, high = off.agg(F.percentile("off", [tail, 1 - tail])).first()[0] or (0.0, 0.0)
    return model.transform(logs.filter("held_out")).select(
        "source_job_id", F.col("pay").alias("actual"), F.exp(F.col("prediction") + low).alias("low"),
        F.exp(F.col("prediction") + high).alias("high"))


def predict_salary(wh: Warehouse) -> DataFrame:
    """Held-out postings with their actual midpoint and the model's prediction."""
    model, data = fit_salary_model(wh)
    scored = model.transform(data.filter("held_out"))
    return scored.select("source_job_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def salary_model_metrics(wh: Warehouse) -> DataFrame:
    """Held-out RMSE and R² of the model against predicting the training mean."""
    model, data = fit_salary_model(wh)
    scored = model.transform(data.filter("held_out"))
    train = data.filter(~F.col("held_out")).agg(F.count(F.lit(1)).alias("train_rows"),
                                               F.avg("label").alias("_mean"))
    test = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("_test_mean"),
        F.sum(F.pow(F.col("label") - F.col("prediction"), 2)).alias("_sse"))
    both = train.withColumn("_one", F.lit(1)).join(test.withColumn("_one", F.lit(1)), "_one")
    base = (scored.select("label").withColumn("_one", F.lit(1))
            .join(F.broadcast(train.select("_mean").withColumn("_one", F.lit(1))), "_one")
            .agg(F.sum(F.pow(F.col("label") - F.col("_mean"), 2)).alias("_base_sse")))
    spread = scored.select("label").withColumn("_one", F.lit(1)).join(
        F.broadcast(test.select("_test_mean").withColumn("_one", F.lit(1))), "_one").agg(
        F.sum(F.pow(F.col("label") - F.col("_test_mean"), 2)).alias("_sst"))
    out = (both.withColumn("_k", F.lit(1)).join(base.withColumn("_k", F.lit(1)), "_k")
           .join(spread.withColumn("_k", F.lit(1)), "_k"))
    return out.select(
        "train_rows", "test_rows",
        F.sqrt(F.col("_base_sse") / F.col("test_rows")).alias("baseline_rmse"),
        F.sqrt(F.col("_sse") / F.col("test_rows")).alias("rmse"),
        (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))
