"""Tests for run audit logging, status rules, and edge cases in reports and forecasts."""

import uuid
from datetime import timedelta

import pytest

from tests.helpers import CLOCK, assert_rows_equal, at, context
from tierline import schemas
from tierline.context import LoadResult
from tierline.frames import create_local_df
from tierline.functions.times import INITIAL_WATERMARK
from tierline.ledger import audit, forecasts, reports, watermarks
from tierline.ledger.store import Load


def make_loads_df(spark, column_names, *rows):
    defaults = {
        "audit_id": "a",
        "target_object": "t",
        "load_timestamp": at(0),
        "status": "SUCCESS",
    }
    return create_local_df(
        spark,
        [defaults | dict(zip(column_names.split(), row)) for row in rows],
        schemas.LOADS_SCHEMA,
    )


def test_run_stays_started_until_closed_and_fails_if_any_load_fails(spark, environment):
    ledger = environment.ledger
    ledger.create_run_view()
    with ledger.run(context(), "Bronze", "nightly", 7) as run:
        assert_rows_equal(ledger.runs().select("status", "end_ts"), [("STARTED", None)])
        run.audit(Load("a", "b", mapping_id=1), lambda: LoadResult.reconciled(5, 5))
        run.audit(Load("a", "c's", mapping_id=2), lambda: LoadResult.reconciled(5, 4))
    expected_run = (
        run.audit_id,
        "7",
        "bronze",
        "run_1",
        "FAILED",
        CLOCK,
        CLOCK,
        "system",
        "dev",
    )
    assert_rows_equal(spark.table(ledger.run_view.identifier), [expected_run])
    assert_rows_equal(
        ledger.loads().select("target_object", "status"),
        [("b", "SUCCESS"), ("c's", "FAILED")],
    )
    assert_rows_equal(
        ledger.errors().select("job_id", "job_name", "error_timestamp"),
        [(7, "nightly", CLOCK)],
    )
    assert ledger.loaded_mappings("run_1") == {1}


def test_load_exception_is_logged_and_reraised(environment):
    ledger = environment.ledger
    with pytest.raises(ZeroDivisionError), ledger.run(context(), "gold") as run:
        run.audit(Load(None, "b"), lambda: 1 / 0)
    assert_rows_equal(ledger.runs().select("job_id", "status"), [(None, "FAILED")])
    assert_rows_equal(
        ledger.loads().select("records_read", "records_written", "status"),
        [(0, 0, "FAILED")],
    )
    [error] = ledger.errors().collect()
    assert error.error_message == "Load of b failed: division by zero"
    assert error.error_id.startswith("err_") and uuid.UUID(error.error_id[4:])


def test_missing_audit_ids_are_generated_and_runs_close_only_once(spark, environment):
    ledger = environment.ledger
    ledger.open_runs(
        create_local_df(
            spark, [{"audit_id": "a"}, {"audit_id": "b"}, {}, {}], schemas.RUNS_SCHEMA
        )
    )
    ledger.record_loads(
        make_loads_df(spark, "audit_id status", ("a", "failed"), ("a", "SUCCESS"))
    )
    for status, end_ts in (("Cancelled", at(2)), ("SUCCESS", at(1))):
        run_updates = [
            {"audit_id": audit_id, "status": status, "end_ts": end_ts}
            for audit_id in "ab"
        ]
        ledger.close_runs(create_local_df(spark, run_updates, schemas.RUNS_SCHEMA))
    expected = [
        (1, "FAILED", at(2)),
        (1, "Cancelled", at(2)),
        (36, "STARTED", None),
        (36, "STARTED", None),
    ]
    assert_rows_equal(
        ledger.runs().selectExpr("length(audit_id)", "status", "end_ts"), expected
    )


def test_reported_status_is_reconciled_with_commit_metrics_per_layer(spark):
    # Each case is (reported status, layer, records read, expected status, expected records written).
    cases = [
        ("success", "Bronze", 10, "SUCCESS", 10),
        ("success", "bronze", 7, "FAILED", 10),
        ("success", "bronze", None, "FAILED", 10),
        ("SUCCESS", "silver", 7, "SUCCESS", 10),
        ("SUCCESS", "silver", 10, "FAILED", 10),
        ("success", "gold", 1, "success", 10),
        ("success", None, 1, "success", 10),
        ("Failed", "bronze", 10, "Failed", 0),
        ("SKIPPED", "bronze", 1, "SKIPPED", 10),
    ]
    commits_df = spark.createDataFrame(
        [
            (1, "t", at(0), {"numOutputRows": "99"}),
            (2, "t", at(0), {"numOutputRows": "10", "numActiveRows": "7"}),
            (3, "t", at(1), None),
        ],
        "commit_id int, target_object string, commit_ts timestamp_ntz, operation_metrics map<string,string>",
    )
    audited_df = audit.audit_against_commits(
        make_loads_df(spark, "status layer records_read", *cases), commits_df
    )
    assert_rows_equal(
        audited_df.select("layer", "records_read", "status", "records_written"),
        [row[1:] for row in cases],
    )


def test_only_exact_success_status_advances_watermark(spark):
    rows = [
        (1, "SUCCESS", at(1)),
        (1, "success", at(2)),
        (1, "FAILED", at(3)),
        (None, "SUCCESS ", at(4)),
    ]
    watermarks_df = watermarks.get_success_watermarks(
        make_loads_df(spark, "job_id status load_timestamp", *rows)
    )
    assert_rows_equal(watermarks_df, [(1, "t", at(1)), (None, "t", INITIAL_WATERMARK)])


def test_outage_ends_on_success_at_or_after_last_failure(spark, either_plan):
    rows = [
        ("failed", at(1)),
        ("failed", at(1)),
        ("SKIPPED", at(2)),
        ("FAILED", at(3)),
        ("success", at(3)),
    ]
    rows += [("FAILED", at(hour)) for hour in range(4, 44)]
    outages_df = reports.outages(make_loads_df(spark, "status load_timestamp", *rows))
    assert_rows_equal(
        outages_df, [("t", at(1), at(3), 2, at(3)), ("t", at(4), at(43), 40, None)]
    )


def test_target_is_stale_after_more_than_seven_days(spark):
    mappings_df = create_local_df(
        spark,
        [{"id": n, "active_flag": n < 4} for n in range(1, 5)],
        schemas.MAPPINGS_SCHEMA,
    )
    cutoff = CLOCK - timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    rows = [
        (1, "SUCCESS", cutoff),
        (1, "FAILED", cutoff),
        (2, "SUCCESS", cutoff - epsilon),
        (2, "FAILED", cutoff),
    ]
    loads_df = make_loads_df(
        spark, "mtdt_id status load_timestamp", *rows, (3, "SUCCESS", CLOCK + epsilon)
    )
    freshness_df = reports.freshness(mappings_df, loads_df, CLOCK).select(
        "mapping_id", "failures_since", "freshness"
    )
    assert_rows_equal(freshness_df, [(1, 0, "FRESH"), (2, 1, "STALE"), (3, 0, "NEVER")])


def test_volume_model_learns_weekly_seasonality_and_is_robust_to_outliers(spark):
    baseline_counts = {
        at(24 * day): 100 if day % 7 == 0 else 1000 for day in range(280)
    }
    training_rows = [
        ("t", load_ts, row_count)
        for load_ts, row_count in (baseline_counts | {at(24): 10**12}).items()
    ]
    scoring_rows = [
        ("t", at(24 * 280), 100),
        ("t", at(24 * 281), 100),
        ("unseen", at(24 * 282), 1000),
    ]
    loads_df = make_loads_df(
        spark,
        "target_object load_timestamp records_read",
        *training_rows,
        *scoring_rows
    )
    predictions = (
        forecasts.score_volumes(loads_df, at(24 * 280))
        .orderBy("load_timestamp")
        .collect()
    )
    assert [row.expected_rows for row in predictions] == pytest.approx(
        [100, 1000, 1000], rel=0.01
    )
    assert [row.unusual for row in predictions] == [False, True, False]


def test_failure_risk_uses_only_prior_loads(spark):
    training_rows = [
        ("shaky", at(day * 24), "FAILED" if day % 2 else "SUCCESS") for day in range(56)
    ]
    training_rows += [("solid", at(day * 24), "SUCCESS") for day in range(56)]

    def get_risk_by_target(actual_status):
        scoring_rows = [
            (target, at(56 * 24), actual_status)
            for target in ("shaky", "unseen", "solid")
        ]
        loads_df = make_loads_df(
            spark, "target_object load_timestamp status", *training_rows, *scoring_rows
        )
        return dict(
            forecasts.score_failure_risk(loads_df, at(56 * 24))
            .select("target_object", "risk")
            .collect()
        )

    risk_by_target = get_risk_by_target("SUCCESS")
    assert risk_by_target == get_risk_by_target("FAILED")
    assert (
        1
        > risk_by_target["shaky"]
        > risk_by_target["unseen"]
        > risk_by_target["solid"]
        > 0
    )


def test_forecast_models_return_defaults_without_history(spark):
    loads_df = make_loads_df(spark, "records_read", (5,))
    assert_rows_equal(
        forecasts.score_volumes(loads_df, at(0)).select("expected_rows"), [(0.0,)]
    )
    assert_rows_equal(
        forecasts.score_failure_risk(loads_df, at(0)).select("risk"), [(0.5,)]
    )
