"""Train an escalation classifier on decided alerts so that pending alerts can be prioritised by risk."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double
from tapewatch.functions.statistics import has_multiple_values
from tapewatch.primitives.ordered import with_row_number
from tapewatch.sources.scratch import materialize

_ESCALATED_STATUSES = ("ESCALATED", "STR_FILED")
_DISMISSED_STATUSES = ("CLOSED",)
_PENDING_STATUSES = ("OPEN", "UNDER_REVIEW")

# Floating-point sums across partitions vary slightly between runs. Round the fitted parameters for reproducibility.
_FIT_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class TriageModel:
    """Logistic regression on mean-centred features. Missing values are imputed with the training mean."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]

    def probability(self) -> Column:
        terms = (
            weight * _center_feature(name, self.means[name])
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def alert_features() -> dict[str, Column]:
    """Return the features available at alert creation. To avoid target leakage, never use fields set by a review."""
    features = {
        "log_notional": F.log1p(F.abs("notional_at_alert")),
        "log_zscore": F.log1p(F.abs("zscore_at_alert")),
        "is_critical": F.col("severity") == "CRITICAL",
        "is_wash_trading": F.col("alert_type") == "WASH_TRADING",
        "is_volume_anomaly": F.col("alert_type") == "VOLUME_ANOMALY",
        "is_over_threshold": F.col("regulatory_threshold_breached"),
        "is_reportable": F.col("fintrac_reportable"),
    }
    return {name: as_double(value) for name, value in features.items()}


def fit_triage_model(training_df: DataFrame, reg_param: float = 0.01) -> TriageModel:
    """Fit the model on the features and a boolean `label`. Use the base rate if the label or all features are constant."""
    feature_names = list(alert_features())
    row_count, escalated_count, *means = training_df.agg(
        F.count("*"),
        F.count_if("label"),
        *(
            F.when(has_multiple_values(name), F.round(F.avg(name), _FIT_DECIMAL_PLACES))
            for name in feature_names
        )
    ).first()
    means = {name: mean for name, mean in zip(feature_names, means) if mean is not None}
    if escalated_count in (0, row_count) or not means:
        return TriageModel(
            math.log((escalated_count + 1) / (row_count - escalated_count + 1)), {}, {}
        )

    feature_vector = array_to_vector(
        F.array(*(_center_feature(name, mean) for name, mean in means.items()))
    )
    examples = training_df.select(
        feature_vector.alias("features"), as_double("label").alias("label")
    )
    lr_model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(examples)
    weights = dict(
        zip(means, lr_model.coefficients.toArray().round(_FIT_DECIMAL_PLACES).tolist())
    )
    return TriageModel(round(lr_model.intercept, _FIT_DECIMAL_PLACES), weights, means)


def triage_alerts(alerts: DataFrame, training_percent: int = 80) -> DataFrame:
    """Train on the oldest decided alerts, then score the newer decided (`holdout`) and `pending` alerts."""
    status = F.col("status")
    features = alert_features()
    label = F.when(status.isin(*_ESCALATED_STATUSES), True).when(
        status.isin(*_DISMISSED_STATUSES), False
    )
    examples = alerts.withColumns({**features, "label": label}).select(
        "id", "created_at", "status", "label", *features
    )

    ordered = with_row_number(
        examples.dropna(subset="label"),
        [],
        ["created_at", "id"],
        "position",
        size="decided",
    )
    is_training = F.col("position") * 100 <= F.col("decided") * training_percent
    labelled_df = materialize(
        ordered.select(
            *examples.columns,
            F.when(is_training, "training").otherwise("holdout").alias("subset")
        )
    )
    model = fit_triage_model(labelled_df.filter(F.col("subset") == "training"))

    pending_df = examples.filter(status.isin(*_PENDING_STATUSES)).withColumn(
        "subset", F.lit("pending")
    )
    scoring_df = labelled_df.filter(F.col("subset") == "holdout").unionByName(
        pending_df
    )
    return scoring_df.select(
        "id", "subset", "label", model.probability().alias("probability")
    )


def _center_feature(name: str, mean: float) -> Column:
    return F.coalesce(F.col(name) - mean, F.lit(0.0))
