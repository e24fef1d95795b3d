import pytest

from tapewatch.operators import listings, reports
from tapewatch.plans.serving import jobs
from tapewatch.schemas import AML_ALERTS, AUDIT_LOG, RISK_SIGNALS
from tapewatch.sources.tables import read_table
from tests.tables import at, get_physical_plan, table, values, write_tables


@pytest.mark.parametrize(
    ("job", "maximum"),
    [
        (jobs.recent_signals, 500),
        (jobs.recent_signals_by_symbol, 500),
        (jobs.recent_alerts, 200),
        (jobs.alerts_by_status, 200),
        (jobs.reportable_alerts, 200),
        (jobs.audit_trail, 1000),
    ],
)
def test_out_of_range_limit_is_rejected(spark, test_data, job, maximum):
    data_dir = str(test_data / "sf0.001")
    assert job(spark, data_dir, limit=maximum).count() > 0
    for limit in (-1, maximum + 1):
        with pytest.raises(ValueError, match="limit"):
            job(spark, data_dir, limit=limit)


def test_symbol_filter_uppercases_argument_but_not_stored_values(spark):
    signals = table(
        spark,
        RISK_SIGNALS,
        [{"symbol": symbol} for symbol in ("BTCUSDT", "btcusdt", "BTCUSDT", "ETH")],
    )
    assert values(
        listings.get_recent_signals(signals, "BtcUsdt"), "list_rank", "id"
    ) == [(1, 3), (2, 1)]
    assert listings.get_recent_signals(signals, "").count() == 4
    assert listings.get_recent_signals(signals, limit=0).count() == 0


def test_listing_pushes_down_filter_and_avoids_global_sort(spark, test_data):
    plan = get_physical_plan(
        jobs.recent_signals(spark, str(test_data / "sf0.001"), symbol="btcusdt")
    )
    assert (
        "EqualTo(symbol,BTCUSDT)" in plan
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )


def test_compliance_summary_counts_only_latest_alerts(spark):
    alerts = table(
        spark,
        AML_ALERTS,
        [{"status": "OPEN", "created_at": at(0)}, {"created_at": at(1)}],
    )
    assert values(
        reports.build_compliance_summary(alerts, horizon=1), "total_alerts", "open"
    ) == [(1, 0)]
    assert values(
        reports.build_compliance_summary(alerts, horizon=None), "total_alerts", "open"
    ) == [(2, 1)]


def test_every_alert_query_is_written_to_audit_log(spark, tmp_path):
    data_dir = write_tables(tmp_path, aml_alerts=[{"status": "OPEN"}])
    output_dir = str(tmp_path / "out")
    assert (
        jobs.recent_alerts(spark, data_dir, output_dir, status="open", limit=5).count()
        == 1
    )
    jobs.recent_alerts(spark, data_dir, output_dir)
    jobs.recent_alerts(spark, data_dir, output_dir)
    jobs.alerts_by_status(spark, data_dir, output_dir)
    statuses = ["ESCALATED", "None", "None", "OPEN", "STR_FILED", "UNDER_REVIEW"]
    assert values(read_table(spark, output_dir, AUDIT_LOG), "action") == [
        *(f"Queried alerts status={status} limit=50" for status in statuses),
        "Queried alerts status=open limit=5",
    ]


def test_replayed_requests_do_not_duplicate_audit_events(spark, tmp_path):
    requests = [
        {"endpoint": "/compliance/alerts", "row_limit": limit}
        for limit in (None, -1, 201)
    ]
    data_dir = write_tables(tmp_path, aml_alerts=[{}], api_requests=requests)
    output_dir = str(tmp_path / "out")
    jobs.serve_alert_requests(spark, data_dir, output_dir)
    responses = jobs.serve_alert_requests(spark, data_dir, output_dir)
    assert values(responses, "outcome", "ids") == [
        ("ok", [1]),
        ("refused", None),
        ("refused", None),
    ]
    assert values(read_table(spark, output_dir, AUDIT_LOG), "actor", "action") == [
        ("api", "Queried alerts status=None limit=-1"),
        ("api", "Queried alerts status=None limit=50"),
    ]
