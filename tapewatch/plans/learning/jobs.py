"""Jobs that train and apply models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.models import trade_outliers
from tapewatch.models.price_impact import fit_price_impact
from tapewatch.models.regimes import cluster_windows
from tapewatch.models.triage import triage_alerts
from tapewatch.models.window_distance import score_windows
from tapewatch.schemas import AML_ALERTS, MODEL_SCORE_TYPE, RAW_TRADES, RISK_SIGNALS
from tapewatch.sources.scratch import materialize, resolve_output_folder
from tapewatch.sources.stores import replace
from tapewatch.sources.tables import read_table


def window_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-symbol baseline of activity, volume and range, and score each window by its distance from it."""
    return score_windows(read_table(spark, data_dir, RAW_TRADES))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading windows into four regimes, so that calm and volatile markets can be analyzed separately."""
    return cluster_windows(read_table(spark, data_dir, RAW_TRADES))


def price_impact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-symbol model of the price impact of order flow imbalance."""
    return fit_price_impact(read_table(spark, data_dir, RAW_TRADES))


def alert_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on decided alerts and predict the escalation probability of pending alerts."""
    return triage_alerts(read_table(spark, data_dir, AML_ALERTS))


def trade_outlier_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an outlier model on trade price, size and timing, and use it to score trades, signals and alerts.

    Writes the model, the scored trades, and copies of the signal and alert tables with `anomaly_score` populated;
    a rerun overwrites them. Returns every row of the three tables with its `outcome`: `scored`, `kept` if it
    already had a score, `unusable` for an unscored trade, or `no_trades` for an unscored signal or alert.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_trades = read_table(spark, data_dir, RAW_TRADES)
    features = materialize(trade_outliers.extract_trade_features(raw_trades))
    model = replace(folder / "model", trade_outliers.fit_outlier_model(features))
    scored_trades = replace(
        folder / "scored_trades", trade_outliers.score_outliers(features, model)
    )

    def build_outcomes(
        source: str,
        input_df: DataFrame,
        scored_df: DataFrame,
        had_score: Column,
        fallback: str,
    ) -> DataFrame:
        joined = input_df.select("id", had_score.alias("was_stored")).join(
            scored_df, "id", "left"
        )
        score = F.col("anomaly_score").cast(MODEL_SCORE_TYPE)
        outcome = (
            F.when(F.col("was_stored"), "kept")
            .when(score.isNotNull(), "scored")
            .otherwise(fallback)
        )
        return joined.select(
            F.lit(source).alias("source"), "id", outcome.alias("outcome"), score
        )

    scores = build_outcomes(
        RAW_TRADES.name, raw_trades, scored_trades, F.lit(False), "unusable"
    )
    fill_functions = {
        RISK_SIGNALS: trade_outliers.fill_signal_scores,
        AML_ALERTS: trade_outliers.fill_alert_scores,
    }
    for schema, fill_scores in fill_functions.items():
        input_df = read_table(spark, data_dir, schema)
        scored_df = replace(
            folder / schema.name,
            fill_scores(
                input_df, trade_outliers.aggregate_window_scores(scored_trades)
            ),
        )
        scores = scores.unionByName(
            build_outcomes(
                schema.name,
                input_df,
                scored_df,
                F.isnotnull("anomaly_score"),
                "no_trades",
            )
        )
    return scores
