"""Predict the probability that a contact attempt reaches the debtor.

A logistic regression uses three target-encoded features: the baseline contact rate for the record's
type and state, the lift over that baseline for the hour of day, and the lift for the record itself.
Rates based on few attempts are smoothed towards a prior.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    format_string,
    hour,
    lit,
    log,
    zeroifnull,
)

from linekeeper.functions.times import date_of
from linekeeper.functions.values import total
from linekeeper.models import DEFAULT_CUTOFF
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Draft, Store, Version

# Smoothing strength: the attempt count at which a group's rate and the prior have equal weight.
KIND_PRIOR, HOUR_PRIOR, RECORD_PRIOR = 5, 300, 10

_NUM_FEATURES = 3
_LOOKUP_KEYS = {
    "kind_rates": "kind",
    "hour_lifts": "hour",
    "record_history": "id_detalle",
}


def contact_success_model(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on attempts before ``cutoff`` and predict the contact probability for the rest.

    Publishes the model, then scores with the published version using :func:`score_attempts`.
    """
    tables = Tables(spark, data_dir)
    attempts = materialise(enrich_attempts(tables.actions, tables.records))
    is_train = date_of("recorded_at") < cutoff
    with Store(spark, out_dir).new_version() as version:
        _train(attempts.filter(is_train).dropna(subset="contacto"), version)
    scored = score_attempts(attempts.filter(~is_train), version)
    return scored.select("id_gestion", "contacto", "p_contact")


def enrich_attempts(actions: DataFrame, records: DataFrame) -> DataFrame:
    """Deduplicate actions and add ``hour`` and the contact record's ``kind`` (type and state)."""
    attempts = actions.select(
        "id_gestion", "id_detalle", "recorded_at", "contacto"
    ).distinct()
    return join_split(attempts, records, ["id_detalle"], "left").select(
        *attempts.columns,
        hour("recorded_at").alias("hour"),
        format_string("%s/%s", "tipo_detalle", "tipo_estado").alias("kind"),
    )


def score_attempts(attempts: DataFrame, model: Version) -> DataFrame:
    """Add ``p_contact`` to enriched attempts using a published model. Labels are not read."""
    regression = LogisticRegressionModel.load(f"{model.path}/regression")
    enriched = _with_history(attempts, model)
    features = _feature_vector(col("record_surplus"), col("record_attempts"))
    scored = regression.transform(enriched.withColumn("features", features))
    return scored.select(
        *attempts.columns, vector_to_array("probability")[1].alias("p_contact")
    )


def _train(attempts: DataFrame, model: Draft) -> None:
    label = col("contacto").cast("double")
    overall_rate = model.write(
        "overall_rate",
        attempts.agg(((total(label) + 1) / (count("*") + 2)).alias("rate")),
    ).first()["rate"]
    kind_rate = (F.sum(label) + KIND_PRIOR * overall_rate) / (count("*") + KIND_PRIOR)
    kind_rates = model.write(
        "kind_rates", attempts.groupBy("kind").agg(kind_rate.alias("kind_rate"))
    )

    residual = label - col("kind_rate")
    attempts_with_rate = join_split(attempts, kind_rates, ["kind"])
    model.write_all(
        hour_lifts=attempts_with_rate.groupBy("hour").agg(
            (F.sum(residual) / (count("*") + HOUR_PRIOR)).alias("hour_lift")
        ),
        record_history=attempts_with_rate.dropna(subset="id_detalle")
        .groupBy("id_detalle")
        .agg(
            F.sum(residual).alias("record_surplus"), count("*").alias("record_attempts")
        ),
    )

    # Leave-one-out encoding: exclude each attempt from its record's history to avoid label leakage.
    features = _feature_vector(
        col("record_surplus") - residual, col("record_attempts") - 1
    )
    examples = (
        _with_history(attempts, model).select(label, features).toDF("label", "features")
    )
    # One all-zero example per class keeps the fit well defined when training data is scarce.
    pseudo_examples = attempts.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), array_to_vector(array_repeat(lit(0.0), _NUM_FEATURES))
    )
    regression = LogisticRegression(regParam=0.005, tol=1e-5).fit(
        examples.union(pseudo_examples)
    )
    regression.save(f"{model.path}/regression")


def _with_history(attempts: DataFrame, model: Version) -> DataFrame:
    for table, join_key in _LOOKUP_KEYS.items():
        attempts = join_split(attempts, model.read(table), [join_key], "left")
    overall_rate = model.read("overall_rate").scalar()
    return attempts.withColumn("kind_rate", coalesce("kind_rate", overall_rate))


def _feature_vector(residual_sum: Column, record_attempts: Column) -> Column:
    kind_log_odds = log(col("kind_rate") / (1 - col("kind_rate")))
    lifts = col("hour_lift"), residual_sum / (record_attempts + RECORD_PRIOR)
    return array_to_vector(array(kind_log_odds, *map(zeroifnull, lifts)))
