"""Predict the probability that a payment attempt is approved.

The baseline is each payment method's smoothed approval rate. A ridge logistic regression adjusts
it for the amount, the hour and the time since the order. The adjustments are kept only if the
training data clearly supports them, so the model falls back to the baseline when data is sparse.
"""

import math
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from cartwright.functions.dates import instant, micros_between, utc_hour
from cartwright.operators.joins import join_dimension
from cartwright.plans.reports.payments import is_approved
from cartwright.sources.readers import read_table
from cartwright.sources.schema import ORDERS, PAYMENT, PAYMENT_WINDOW_MICROS
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse

MODEL_TABLE = "approval_model"

_FEATURE_COLUMNS = ["payment_method", "hour", "log_amount", "is_late"]
# Approximate label variance, used to convert a unit prior on each weight into a ridge penalty.
_LABEL_VARIANCE = 0.2
_MAX_LOGIT = 12.0
_DECIMALS = 4

Model = dict[str, Any]


def predict_payment_approval(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    learn_before: str = "2025-01-01",
    retrain: bool = True,
) -> DataFrame:
    """Train on payments before ``learn_before`` and predict approval probability for the rest.

    The model is saved in ``store_dir``. If ``retrain`` is false, the saved model is reused.
    """
    warehouse = Warehouse(spark, store_dir)
    orders = read_table(spark, data_dir, ORDERS)
    payments = read_table(spark, data_dir, PAYMENT)
    is_training = col("payment_date") < instant(learn_before)
    if retrain:
        train(warehouse, payments.filter(is_training), orders)
    scored = score(warehouse, payments.filter(~is_training), orders)
    return scored.select("payment_id", is_approved().alias("approved"), "probability")


def train(warehouse: Warehouse, payments: DataFrame, orders: DataFrame) -> None:
    """Fit the model and publish it as a table of per-method logits, with weights as properties.

    Payments are first aggregated by feature values, so the fit iterates over a table whose
    size does not depend on the number of payments.
    """
    attempts = F.sum("attempts")
    approvals = F.sum("approvals")
    grouped = materialize(
        _with_features(payments, orders)
        .groupBy(_FEATURE_COLUMNS)
        .agg(count("*").alias("attempts"), count_if(is_approved()).alias("approvals"))
    )
    logit = log((approvals + 1) / (attempts - approvals + 1)).alias("method_logit")
    draft = warehouse.draft(MODEL_TABLE, grouped.groupBy("payment_method").agg(logit))

    attempts_with_amount = F.sum(when(isnotnull("log_amount"), col("attempts")))
    mean_log_amount = try_divide(
        F.sum(col("log_amount") * col("attempts")), attempts_with_amount
    )
    attempt_count, centre = grouped.agg(attempts, zeroifnull(mean_log_amount)).first()
    baseline = {"centre": centre, "intercept": 0.0, "weights": {}}
    training = join_dimension(
        grouped, warehouse.read(MODEL_TABLE, draft), "payment_method"
    )
    warehouse.publish(
        MODEL_TABLE,
        draft,
        properties=(
            _fit_corrections(baseline, training, attempt_count)
            if attempt_count
            else baseline
        ),
    )


def score(warehouse: Warehouse, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the saved model's ``probability`` to the payments that have a matching order."""
    version = warehouse.version(MODEL_TABLE)
    method_logits = warehouse.read(MODEL_TABLE, version)
    attempts = _with_features(payments, orders)
    with_logits = join_dimension(
        attempts, method_logits, "payment_method", "left", keys_like=payments
    )
    return with_logits.select(
        *payments.columns,
        _approval_probability(version.properties).alias("probability"),
    )


def _fit_corrections(baseline: Model, training: DataFrame, attempt_count: int) -> Model:
    """Return the fitted model if it beats the baseline on AIC, otherwise the baseline."""
    features = _scaled_feature_expressions(baseline["centre"])
    approvals = col("approvals")
    attempts = col("attempts")
    feature_vector = array_to_vector(expr(f"array({', '.join(features.values())})"))
    glm = GeneralizedLinearRegression(
        family="binomial",
        weightCol="attempts",
        offsetCol="method_logit",
        regParam=1 / (_LABEL_VARIANCE * attempt_count),
        maxIter=8,
        tol=1e-3,
    ).fit(
        training.withColumns(
            {"features": feature_vector, "label": approvals / attempts}
        )
    )
    # Round for reproducibility: the remaining digits depend on task completion order.
    weights = dict(zip(features, glm.coefficients.toArray().round(_DECIMALS).tolist()))
    fitted = baseline | {
        "intercept": round(glm.intercept, _DECIMALS),
        "weights": weights,
    }

    def log_likelihood(model: Model) -> Column:
        probability = _approval_probability(model)
        return F.sum(
            approvals * log(probability) + (attempts - approvals) * log(1 - probability)
        )

    gain = training.agg(log_likelihood(fitted) - log_likelihood(baseline)).first()[0]
    return fitted if gain > len(weights) + 1 else baseline


def _approval_probability(model: Model) -> Column:
    features = _scaled_feature_expressions(model["centre"])
    terms = [
        f"double({weight!r}) * {features[name]}"
        for name, weight in model["weights"].items()
    ]
    logit = (
        zeroifnull("method_logit") + model["intercept"] + expr(" + ".join(terms) or "0")
    )
    return 1 / (1 + exp(-greatest(least(logit, lit(_MAX_LOGIT)), lit(-_MAX_LOGIT))))


def _with_features(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the model's feature columns to payments. ``log_amount`` is null for free orders."""
    features = {
        "hour": utc_hour("payment_date"),
        "log_amount": floor(log("total_amount") * 4) / 4,
        "is_late": micros_between("order_date", "payment_date") > PAYMENT_WINDOW_MICROS,
    }
    order_lookup = orders.select("order_id", "order_date", "total_amount")
    return join_dimension(payments, order_lookup, "order_id").withColumns(features)


def _scaled_feature_expressions(centre: float) -> dict[str, str]:
    """Return the regression features as SQL, each scaled by its plausible effect size."""
    amount = f"least(greatest(coalesce(log_amount - double({centre!r}), 0), -6), 6)"
    features = {
        "amount": f"0.5D * {amount}",
        "amount_squared": f"0.03D * pow({amount}, 2)",
        "free": "2D * int(log_amount IS NULL)",
        "late": "0.2D * int(is_late)",
    }
    for harmonic in (1, 2):
        for trig_fn in ("sin", "cos"):
            features[f"{trig_fn}_{harmonic}"] = (
                f"0.25D * {trig_fn}(hour * {harmonic * math.tau / 24}D)"
            )
    return features | {
        f"hour_{hour}": f"0.12D * int(hour = {hour})" for hour in range(24)
    }
