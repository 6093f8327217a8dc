"""Tests that streaming output is unaffected by micro-batch boundaries, replays and restarts."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendkit import Warehouse, read_star
from lendkit.schema import FACT, FEED
from lendkit.streaming import crosscheck, ingest, monitors, state
from lendkit.streaming.batches import read_feed_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    JULY,
    LATE,
    delivery,
    make_fact_csv_lines,
    loans,
    write_csv_files,
    write_parquet,
)
from tests.comparing import (
    NO_AUTOMATIC_BROADCAST,
    assert_matches_sql,
    get_physical_plan,
    settings,
    sorted_rows,
    get_operators_above_scans,
    collect_as_dict,
)


def deliver(directory: Path, name: str, rows: list[dict]) -> None:
    write_parquet(directory / f"{name}.parquet", FEED, rows)


def delete_last_checkpoint_commit(target: Warehouse) -> None:
    """Simulate a crash between publishing a batch and committing it to the checkpoint."""
    commits_dir = Path(target.root, "_progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def start_upsert(feed, _, target):
    return ingest.start_feed_upsert(feed, target)


def latest_states(target):
    columns = "loan_id feed_id extracted_at status_key total_pymnt out_prncp recoveries".split()
    return ingest.latest_loans(target).select(*columns)


def table(name):
    return lambda target: target.read(name)


# Stream name -> (start function, a table written by every batch, result reader, reference SQL).
FEED_STREAMS = {
    "upsert": (
        start_upsert,
        "latest_loans",
        latest_states,
        crosscheck.STREAM_FEED_UPSERT,
    ),
    "risk": (
        monitors.start_risk_by_grade,
        "loan_totals",
        table(monitors.RISK_BY_GRADE),
        crosscheck.STREAM_RISK_BY_GRADE,
    ),
    "alerts": (
        monitors.start_payment_alerts,
        "loan_states",
        table(monitors.PAYMENT_ALERTS),
        crosscheck.STREAM_QUARTERLY_DROP_ALERT,
    ),
    "quality": (
        monitors.start_daily_quality,
        monitors.DAILY_QUALITY,
        table(monitors.DAILY_QUALITY),
        crosscheck.STREAM_DAILY_FEED_QUALITY,
    ),
    "watch_list": (
        monitors.start_watch_list,
        "watch_list",
        monitors.watch_list,
        crosscheck.STREAM_NEWLY_AT_RISK_LOANS,
    ),
}


@pytest.mark.parametrize("stream", FEED_STREAMS)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward_folder, tmp_path, target, monkeypatch, stop_after_writing, stream
):
    start_stream, written_table, read_result, expected_sql = FEED_STREAMS[stream]
    monkeypatch.setattr(state, "MAX_PARTS", 2)
    rows = generate_edge_case_tables()["loan_feed"]
    landing_dir = tmp_path / "landing"

    def run_stream() -> Warehouse:
        reopened = Warehouse(spark, target.root)
        feed = read_feed_stream(spark, str(landing_dir), files_per_batch=1)
        start_stream(
            feed, read_star(spark, awkward_folder), reopened
        ).awaitTermination()
        return reopened

    deliver(landing_dir, "a", rows[0::4])
    deliver(landing_dir, "b", rows[1::4])
    with stop_after_writing(written_table, times=2), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    delete_last_checkpoint_commit(run_stream())
    deliver(landing_dir, "c", rows[2::4] + rows[:100])
    deliver(landing_dir, "d", rows[3::4])

    final_warehouse = run_stream()
    assert sum("batch" in job for job in final_warehouse.published_jobs()) == 4
    assert_matches_sql(read_result(final_warehouse), awkward_folder, expected_sql)


@pytest.mark.parametrize(
    ("stream", "listed_keys"),
    [
        ("upsert", 1000),
        ("risk", 1000),
        ("alerts", 0),
        ("watch_list", 1000),
        ("watch_list", 0),
    ],
)
def test_batches_do_not_shuffle_stored_loans_or_previous_state(
    spark, make_star, tmp_path, target, monkeypatch, written_plans, stream, listed_keys
):
    start_stream, _, read_result, _ = FEED_STREAMS[stream]
    monkeypatch.setattr(state, "MAX_PARTS", 2)
    monkeypatch.setattr(state, "MAX_LISTED_KEYS", listed_keys)
    for day in range(3):
        rows = [
            delivery(100 * day + n, n, day, status_key=LATE)
            for n in range(day + 20, 40)
        ]
        deliver(tmp_path / "landing", str(day), rows)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        feed = read_feed_stream(spark, str(tmp_path / "landing"), files_per_batch=1)
        start_stream(feed, make_star(loans(*[{}] * 100)), target).awaitTermination()
        plans = [*written_plans, get_physical_plan(read_result(target))]

    assert (
        len(get_operators_above_scans(plans, "fact_loans.parquet")) <= 2
    ), "only the start may read it"
    # A multi-part scan appears in the plan with an entry count instead of a path.
    scans = get_operators_above_scans(plans, "(stored_loans.parquet|entries)")
    assert (
        scans
        and [
            operators
            for operators in scans
            if "Exchange" in operators.partition("Join")[0]
        ]
        == []
    )
    for pushed_filters in re.findall(r"stored_loans.parquet\]\n(.*)", "".join(plans)):
        assert re.search(r"(In|GreaterThanOrEqual)\(loan_id, ?\[?2\d", pushed_filters)


def test_summaries_are_initialized_from_stored_loans_before_first_file(
    spark, make_star, tmp_path
):
    star = make_star(loans({}, {"date_key": JULY, "total_pymnt": 1}))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    risk_target, alert_target = (
        Warehouse(spark, str(tmp_path / name)) for name in ("risks", "alerts")
    )
    monitors.start_risk_by_grade(
        read_feed_stream(spark, str(landing_dir)), star, risk_target
    ).awaitTermination()
    monitors.start_payment_alerts(
        read_feed_stream(spark, str(landing_dir)), star, alert_target
    ).awaitTermination()
    assert collect_as_dict(
        risk_target.read(monitors.RISK_BY_GRADE), "grade", "loan_count"
    ) == {"A": 2}
    assert collect_as_dict(
        alert_target.read(monitors.PAYMENT_ALERTS), "quarter_num", "alert"
    ) == {1: 0, 3: 1}


def test_alert_is_raised_and_cleared_while_stream_runs(
    spark, make_star, tmp_path, target
):
    star = make_star(loans({}, {"date_key": JULY}))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = monitors.start_payment_alerts(
        read_feed_stream(spark, str(landing_dir)),
        star,
        target,
        every="100 milliseconds",
    )
    try:
        for feed_id, day, payment, expected_alert in [
            (1, 1, 10, True),
            (2, 3, 2_400, False),
            (3, 2, 0, False),
        ]:
            deliver(
                tmp_path,
                "next",
                [delivery(feed_id, 2, day, date_key=JULY, total_pymnt=payment)],
            )
            (tmp_path / "next.parquet").rename(landing_dir / f"{feed_id}.parquet")
            query.processAllAvailable()
            alerts = collect_as_dict(
                target.read(monitors.PAYMENT_ALERTS), "quarter_num", "alert"
            )
            assert alerts == {1: False, 3: expected_alert}
    finally:
        query.stop()


def test_restart_loads_refreshed_fact_table(spark, make_star, tmp_path, target):
    for feed_id, stored_loans in [(1, loans({})), (2, loans({}, {}, {}))]:
        deliver(tmp_path / "landing", str(feed_id), [delivery(feed_id, 100 + feed_id)])
        feed = read_feed_stream(spark, str(tmp_path / "landing"))
        monitors.start_risk_by_grade(
            feed, make_star(stored_loans), target
        ).awaitTermination()
    assert target.read(monitors.RISK_BY_GRADE).first().loan_count == 5


def test_upsert_preserves_columns_and_deduplicates_rejected_rows(
    spark, tmp_path, target
):
    invalid_row = delivery(2, 1, day=9, dti=None)
    deliver(tmp_path / "landing", "a", [delivery(1, 1), invalid_row, invalid_row])
    deliver(tmp_path / "landing", "b", [invalid_row, delivery(3, None)])
    feed = read_feed_stream(spark, str(tmp_path / "landing"), files_per_batch=1)
    ingest.start_feed_upsert(feed, target).awaitTermination()

    assert sorted_rows(ingest.latest_loans(target), "loan_id", "feed_id") == [(1, 1)]
    assert ingest.latest_loans(target).columns[:31] == FACT.columns
    rejected_rows = sorted_rows(
        ingest.rejected_feed_rows(target), "feed_id", "reject_reason"
    )
    assert rejected_rows == [(2, "dti: missing"), (3, "loan_id: missing")]


def test_csv_files_are_staged_exactly_once_across_restarts(
    spark, tmp_path, target, stop_after_writing
):
    def run_stream() -> Warehouse:
        reopened = Warehouse(spark, target.root)
        ingest.start_csv_ingest(
            str(landing_dir), reopened, files_per_batch=1
        ).awaitTermination()
        return reopened

    # The invalid lines are synthetic test data.
    landing_dir = tmp_path / "landing"
    first_file_lines = [
        *make_fact_csv_lines(loans({}, {"loan_id": 1}, {"dti": "?"})),
        "",
        "cut,short",
    ]
    write_csv_files(
        landing_dir,
        {
            "a.csv": first_file_lines,
            "b.csv": make_fact_csv_lines(loans({}), FACT.columns[::-1]),
        },
    )
    with stop_after_writing("staged_loans", times=2), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    delete_last_checkpoint_commit(run_stream())
    write_csv_files(landing_dir, {"c.csv": ["loan_id", "7"], "notes.txt": ["a", "b"]})

    final_warehouse = run_stream()
    assert sorted_rows(ingest.summarize_ingested_files(final_warehouse)) == [
        ("a.csv", 2, 2, 20_000),
        ("b.csv", 1, 0, 10_000),
        ("c.csv", 0, 1, 0),
    ]
    rejected_df = final_warehouse.read_appended(ingest.REJECTED_LINES).where(
        "file_name = 'a.csv'"
    )
    assert sorted_rows(rejected_df, "line_no", "line_text", "reject_reason") == [
        (4, first_file_lines[3], "dti: wrong type"),
        (6, "cut,short", "malformed line"),
    ]
    assert (
        len(
            set(
                sorted_rows(
                    final_warehouse.read_appended(ingest.STAGED_LOANS), *FACT.columns
                )
            )
        )
        == 1
    )


def test_stream_rejects_target_owned_by_another_stream_or_missing_checkpoint(
    spark, make_star, tmp_path, target
):
    deliver(tmp_path / "landing", "a", [delivery(1, 1)])
    feed = read_feed_stream(spark, str(tmp_path / "landing"))
    ingest.start_feed_upsert(feed, target).awaitTermination()
    with pytest.raises(ValueError, match="belongs to the stream feed_upsert"):
        monitors.start_watch_list(feed, make_star(loans({})), target)

    copy_dir = shutil.copytree(
        target.root, tmp_path / "copy", ignore=lambda *_: ["_progress"]
    )
    with pytest.raises(ValueError, match="can't resume"):
        ingest.start_feed_upsert(feed, Warehouse(spark, str(copy_dir)))
