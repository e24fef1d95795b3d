from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapewatch.models import trade_outliers
from tapewatch.models.regimes import cluster_windows
from tapewatch.models.triage import triage_alerts
from tapewatch.plans.catalog import load_sql_definition
from tapewatch.plans.learning import jobs
from tapewatch.schemas import AML_ALERTS, RAW_TRADES
from tapewatch.sources.tables import read_table
from tests.compare import assert_same_table, run_sql
from tests.tables import at, ms, table, values, write_tables


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class TestTriage:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_holdout_auc_is_comparable_to_best_single_feature(
        self, spark, test_data, scale
    ):
        alerts_df = read_table(spark, str(test_data / scale), AML_ALERTS)
        feature_cols = [
            F.abs(name).cast("double").alias(name)
            for name in ("zscore_at_alert", "notional_at_alert")
        ]
        holdout_df = (
            triage_alerts(alerts_df)
            .where("subset = 'holdout'")
            .join(alerts_df.select("id", *feature_cols), "id")
        )
        holdout_pdf = holdout_df.fillna(0).toPandas()
        baseline_auc = max(
            compute_roc_auc(holdout_pdf[name], holdout_pdf["label"])
            for name in holdout_pdf.columns[-2:]
        )
        assert (
            compute_roc_auc(holdout_pdf["probability"], holdout_pdf["label"])
            >= baseline_auc - 0.05
        )

    def test_holdout_labels_and_review_fields_do_not_leak_into_predictions(self, spark):
        def predict_probabilities(holdout_status, **review_fields):
            statuses = (
                ["CLOSED", "ESCALATED"] * 4
                + [holdout_status] * 3
                + ["OPEN", "open", None]
            )
            rows = [
                {
                    "status": status,
                    "notional_at_alert": [5, 900, None][i % 3],
                    "created_at": at(i),
                    **review_fields,
                }
                for i, status in enumerate(statuses)
            ]
            return values(
                triage_alerts(table(spark, AML_ALERTS, rows)),
                "id",
                "subset",
                "probability",
            )

        baseline = predict_probabilities("CLOSED")
        assert [row[:2] for row in baseline] == [
            (9, "holdout"),
            (10, "holdout"),
            (11, "holdout"),
            (12, "pending"),
        ]
        assert baseline == predict_probabilities(
            "STR_FILED", reviewed_by="ada", notes="seen"
        )

    @pytest.mark.parametrize("decided", [0, 5])
    def test_returns_probability_for_empty_or_single_class_training_set(
        self, spark, decided
    ):
        alerts_df = table(
            spark, AML_ALERTS, [{"status": "CLOSED"}] * decided + [{"status": "OPEN"}]
        )
        assert all(
            0 < probability <= 0.5
            for probability in values(triage_alerts(alerts_df), "probability")
        )


class TestRegimes:
    def test_clusters_converge_and_reduce_variance(self, spark, test_data):
        data_dir = str(test_data / "sf0.01")
        windows = jobs.market_regime_clusters(spark, data_dir).toArrow()
        features_sql = f"""
            SELECT symbol, window_start, ln(trade_count) AS log_trades, ln(1 + price_range_bps) AS log_range,
                   abs(buy_volume - sell_volume)::DOUBLE / volume::DOUBLE AS one_sidedness
            FROM ({load_sql_definition("window_summaries")})
        """
        assert_same_table(
            windows.drop_columns("regime"), run_sql(data_dir, features_sql)
        )

        points = (
            windows.select(["log_trades", "log_range", "one_sidedness"])
            .to_pandas()
            .to_numpy()
        )
        points, regimes = points / points.std(axis=0), windows["regime"].to_numpy()
        centroids = np.array(
            [points[regimes == regime].mean(axis=0) for regime in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == regimes).mean() >= 0.95
        assert ((points - centroids[regimes]) ** 2).sum() <= 0.6 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()

    @pytest.mark.parametrize("kinds", [0, 1, 2, 4])
    def test_few_distinct_feature_vectors_each_get_their_own_regime(self, spark, kinds):
        trade_counts = [1] * 50 * min(kinds, 1) + [2, 30, 31][: max(kinds - 1, 0)]
        rows = [
            {"trade_time_ms": ms(30 * window)}
            for window, count in enumerate(trade_counts)
            for _ in range(count)
        ]
        regimes_df = (
            cluster_windows(table(spark, RAW_TRADES, rows))
            .select("log_trades", "regime")
            .distinct()
        )
        assert [
            regime for _, regime in values(regimes_df, "log_trades", "regime")
        ] == list(range(kinds))


class TestTradeOutliers:
    @staticmethod
    def ordinary_trades(seed):
        rng = Random(seed)
        return [
            {
                "trade_time_ms": ms(rng.uniform(0, 6_000)),
                "price": round(rng.gauss(100, 0.02), 2),
                "quantity": round(rng.lognormvariate(0, 0.5), 4),
            }
            for _ in range(2_000)
        ]

    def test_detects_injected_outliers_in_holdout_trades(self, spark):
        model = trade_outliers.fit_outlier_model(
            trade_outliers.extract_trade_features(
                table(spark, RAW_TRADES, self.ordinary_trades(seed=1))
            )
        )
        injected_outliers = [
            {"trade_id": -1, "trade_time_ms": ms(1_000), "price": 100.3},
            {"trade_id": -2, "trade_time_ms": ms(2_000), "quantity": 80},
            {"trade_id": -3, "trade_time_ms": ms(9_000)},
        ]
        edge_cases = [
            {"trade_id": -100, "symbol": "NEW"},
            {"trade_id": -101, "price": 0},
        ]
        holdout_df = trade_outliers.extract_trade_features(
            table(
                spark,
                RAW_TRADES,
                self.ordinary_trades(seed=2) + injected_outliers + edge_cases,
            )
        )
        scored_pdf = (
            trade_outliers.score_outliers(holdout_df, model)
            .toPandas()
            .set_index("trade_id")
        )

        assert list(scored_pdf.loc[[-1, -2, -3], "main_factor"]) == [
            "price",
            "size",
            "timing",
        ]
        assert scored_pdf.loc[[-1, -2, -3], "anomaly_score"].between(0.98, 1).all()
        assert (
            scored_pdf.loc[scored_pdf.index > 0, "anomaly_score"] > 0.98
        ).mean() < 0.04
        assert (
            pd.isna(scored_pdf.loc[-100, "anomaly_score"])
            and -101 not in scored_pdf.index
        )

    def test_signals_and_alerts_inherit_window_anomaly_score(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path,
            raw_trades=[
                {"quantity": 1},
                {"quantity": 50},
                {"trade_time_ms": ms(30)},
                {"price": 0},
            ],
            risk_signals=[
                {"window_start": at(0)},
                {"window_start": at(0), "anomaly_score": 0.125},
            ],
            aml_alerts=[{"created_at": at(31)}, {"created_at": at(999)}],
        )
        result_df = jobs.trade_outlier_model(spark, data_dir)
        actual = {
            row[:2]: row[2:]
            for row in values(result_df, "source", "id", "outcome", "anomaly_score")
        }
        assert actual["raw_trades", 2][1] > actual["raw_trades", 1][1]
        assert (
            actual["risk_signals", 1]
            == actual["aml_alerts", 1]
            == ("scored", actual["raw_trades", 2][1])
        )
        assert actual["risk_signals", 2] == ("kept", 0.125)
        assert (actual["aml_alerts", 2], actual["raw_trades", 4]) == (
            ("no_trades", None),
            ("unusable", None),
        )

    def test_price_size_and_timing_outliers_rank_above_other_trades(
        self, spark, test_data
    ):
        data_dir = str(test_data / "sf0.1")
        labels_sql = """
            SELECT id, coalesce(abs(price - avg(price) OVER w) > 3 * stddev_samp(price) OVER w, false) AS stray,
                   quantity > 50 * median(quantity::DOUBLE) OVER s AS large,
                   coalesce(pause > 20 * avg(pause) OVER s, false) AS paused
            FROM (SELECT *, trade_time_ms - lag(trade_time_ms) OVER (
                      PARTITION BY symbol ORDER BY trade_time_ms, trade_id, id) AS pause
                  FROM raw_trades WHERE price > 0 AND quantity > 0)
            WINDOW s AS (PARTITION BY symbol), w AS (PARTITION BY symbol, trade_time_ms // 30000)
        """
        scores_pdf = (
            jobs.trade_outlier_model(spark, data_dir)
            .where("source = 'raw_trades'")
            .toArrow()
            .to_pandas()
        )
        trades_pdf = (
            run_sql(data_dir, labels_sql).to_pandas().merge(scores_pdf, on="id")
        )
        for label_col in ("stray", "large", "paused"):
            assert (
                compute_roc_auc(
                    trades_pdf["anomaly_score"].astype(float), trades_pdf[label_col]
                )
                > 0.85
            )
