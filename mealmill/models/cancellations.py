"""Predict order cancellation risk."""

import logging
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.analytics.warehouse import last_load_date
from mealmill.models.additive import LOGISTIC, AdditiveModel
from mealmill.operators.tallies import has_status, filter_not_null
from mealmill.schemas import CANCELLED
from mealmill.sources.scratch import materialise

# Features known at order time, mapped to their shrinkage. The rating is only available later.
FEATURES = {"occasion": 15, "restaurant_name": 4, "phone": 6}

_HOURS_PER_DAY_PART = 3

log = logging.getLogger(__name__)


class RiskMetrics(NamedTuple):
    """Metrics on the scored orders. The baseline always predicts the historical rate (AUC 0.5)."""

    area_under_roc: float
    log_loss: float | None
    baseline_log_loss: float | None


class RiskPredictions(NamedTuple):
    """Scored orders (``order_id``, ``cancelled``, ``risk``) and their evaluation metrics."""

    orders: DataFrame
    quality: RiskMetrics


def score_recent_orders(orders: DataFrame, days: int = 14) -> RiskPredictions:
    """Score orders from the last ``days`` days with a model trained on all earlier orders."""
    is_recent = F.col("order_date") > F.date_sub(last_load_date(orders), days)
    day_part = F.floor(F.col("order_hour") / _HOURS_PER_DAY_PART)
    features = filter_not_null(orders, "order_id", "order_date").withColumns(
        {
            "cancelled": has_status(CANCELLED),
            "occasion": F.struct(day_part, "is_weekend", "price_bucket"),
        }
    )
    training = features.filter(~is_recent).withColumn(
        "label", F.col("cancelled").cast("double")
    )

    # Additive smoothing (0.5 per class) avoids rates of 0 and 1, whose log odds are undefined.
    base_rate = training.agg(
        (F.count_if("cancelled") + 0.5) / (F.count("*") + 1)
    ).first()[0]
    model = AdditiveModel(LOGISTIC, base_rate).fit(training, "label", FEATURES)
    recent = features.filter(is_recent).select("order_id", "cancelled", *FEATURES)
    scored = materialise(
        model.predict(recent, "risk").select("order_id", "cancelled", "risk")
    )

    labelled = scored.withColumn("label", F.col("cancelled").cast("double"))
    metrics = RiskMetrics(
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled),
        *scored.agg(_log_loss(F.col("risk")), _log_loss(F.lit(base_rate))).first(),
    )
    log.info("cancellation model: %s", metrics)
    return RiskPredictions(scored, metrics)


def _log_loss(risk: Column) -> Column:
    likelihood = F.when(F.col("cancelled"), risk).otherwise(1 - risk)
    return -F.avg(F.log(F.greatest(likelihood, F.lit(1e-15))))
