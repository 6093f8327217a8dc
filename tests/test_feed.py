from datetime import timedelta

import pytest

from lendkit import Warehouse
from lendkit.plans.build import build_star
from lendkit.plans.feed import insert_new_loans, upsert_latest
from lendkit.plans.queries import feed_upsert_latest, star_full_refresh
from lendkit.quality.repair import repair_band_labels
from lendkit.schema import FACT, FEED
from tests.builders import (
    NEW_YEAR,
    delivery,
    make_dimension_files,
    make_fact_csv_lines,
    loans,
    write_csv_files,
)
from tests.comparing import (
    NO_AUTOMATIC_BROADCAST,
    settings,
    sorted_rows,
    get_operators_above_scans,
    collect_as_dict,
)


@pytest.fixture
def warehouse(make_warehouse):
    """Create a warehouse with loans 1 and 2 and a feed where ``total_pymnt`` equals ``feed_id``."""
    rows = [
        delivery(10, 1, day=5, revol_util=None),
        delivery(11, 1, day=1, received_at=NEW_YEAR + timedelta(days=60)),
        delivery(12, 3, day=0, dti=None),
        delivery(13, 3, day=2),
        delivery(14, 3, day=2),
        delivery(15, 4, day=None),
        delivery(16, 2, term_label="thirteen long"),
    ]
    feed_rows = [{**row, "total_pymnt": row["feed_id"]} for row in rows] * 2
    return make_warehouse(fact_loans=loans({}, {}), loan_feed=feed_rows)


def apply_feed_merge(merge, warehouse):
    return merge(warehouse, warehouse.read(FEED), warehouse)


def test_upsert_applies_all_columns_of_latest_valid_record(warehouse):
    merged_df = apply_feed_merge(upsert_latest, warehouse)
    assert sorted_rows(
        merged_df, "loan_id", "outcome", "feed_id", "total_pymnt", "revol_util"
    ) == [
        (1, "updated", 10, 10, None),
        (2, "kept", None, 3_000, 50),
        (3, "inserted", 14, 14, 50),
    ]
    assert sorted_rows(
        warehouse.read("rejected_feed_rows"), "feed_id", "reject_reason"
    ) == [
        (12, "dti: missing"),
        (15, "extracted_at: missing"),
        (16, "term_label: too long"),
    ]
    assert warehouse.read("feed_report").first().asDict() == {
        "rows_read": 7,
        "rows_inserted": 1,
        "rows_updated": 1,
        "rows_rejected": 3,
        "rows_ignored": 2,
    }


def test_insert_uses_first_valid_record_and_preserves_existing_loans(warehouse):
    merged_df = apply_feed_merge(insert_new_loans, warehouse)
    assert collect_as_dict(merged_df, "loan_id", "total_pymnt") == {
        1: 3_000,
        2: 3_000,
        3: 13,
        4: 15,
    }
    assert tuple(warehouse.read("feed_report").first()) == (7, 2, 0, 2, 3)


@pytest.mark.parametrize("merge", [upsert_latest, insert_new_loans])
def test_merge_is_atomic_and_idempotent(spark, warehouse, merge, stop_after_writing):
    original_rows = sorted_rows(warehouse.read(FACT))
    with stop_after_writing(FACT.name), pytest.raises(InterruptedError):
        apply_feed_merge(merge, warehouse)
    assert sorted_rows(Warehouse(spark, warehouse.root).read(FACT)) == original_rows

    merged_rows = sorted_rows(apply_feed_merge(merge, warehouse), *FACT.columns)
    assert (
        sorted_rows(apply_feed_merge(merge, warehouse), *FACT.columns)
        == merged_rows
        != original_rows
    )


@pytest.fixture
def make_feed(make_warehouse):
    return lambda *rows: make_warehouse(loan_feed=rows).read(FEED)


def test_upsert_result_is_independent_of_feed_order_and_batching(
    make_warehouse, make_feed
):
    late_arrival = {"received_at": NEW_YEAR + timedelta(days=40)}
    first_batch = [
        delivery(1, 1, day=9, total_pymnt=900),
        delivery(2, 3, day=1, total_pymnt=1),
    ]
    second_batch = [
        delivery(3, 1, day=2, total_pymnt=200, **late_arrival),
        delivery(4, 3, day=5, total_pymnt=5),
    ]
    results = []
    for batches in (
        [first_batch, second_batch],
        [second_batch, first_batch],
        [first_batch + second_batch],
    ):
        warehouse = make_warehouse(fact_loans=loans({}, {}))
        for rows in batches:
            merged_df = upsert_latest(warehouse, make_feed(*rows), warehouse)
        results.append(sorted_rows(merged_df.drop("outcome")))
    assert results[0] == results[1] == results[2]
    assert collect_as_dict(merged_df, "loan_id", "total_pymnt") == {
        1: 900,
        2: 3_000,
        3: 5,
    }


def test_row_versions_persist_across_insert_rebucketing_and_repair_to_new_warehouse(
    spark, make_warehouse, make_feed
):
    source = make_warehouse(fact_loans=loans({}))
    upsert_latest(source, make_feed(delivery(1, 1, day=9, total_pymnt=900)), source)
    insert_new_loans(source, make_feed(delivery(2, 2, day=9, total_pymnt=800)), source)
    source.bucket_loans(3)
    repaired = make_warehouse(loan_feed=[delivery(3, 1, day=2), delivery(4, 2, day=2)])
    repair_band_labels(source, repaired)

    merged_df = feed_upsert_latest(spark, repaired.root)
    assert sorted_rows(merged_df, "loan_id", "outcome", "feed_id", "total_pymnt") == [
        (1, "kept", None, 900),
        (2, "kept", None, 800),
    ]
    assert repaired.loan_buckets().count == 3


@pytest.fixture(params=["built", "refreshed", "merged", "rebucketed"])
def written_warehouse(request, spark, make_warehouse, make_export, make_feed, tmp_path):
    """Create a warehouse with loans 1 to 50, parametrized by the job that writes the fact table."""
    overrides = [{}] * 50
    warehouse = make_warehouse(fact_loans=loans(*overrides))
    if request.param == "built":
        build_star(make_export(*overrides), warehouse)
    elif request.param == "refreshed":
        files = make_dimension_files() | {
            "fact_loans.csv": make_fact_csv_lines(loans(*overrides))
        }
        star_full_refresh(
            spark, write_csv_files(tmp_path / "csv", files), warehouse.root
        )
    elif request.param == "merged":
        upsert_latest(warehouse, make_feed(), warehouse)
    else:
        warehouse.bucket_loans(3)
    return Warehouse(spark, warehouse.root)


def test_merges_do_not_shuffle_bucketed_fact_table(
    spark, written_warehouse, make_feed, target, written_plans
):
    feed_df = make_feed(*(delivery(n, 40 + n) for n in range(1, 21)))
    with settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.shuffle.partitions": "11"}
    ):
        insert_new_loans(written_warehouse, feed_df, target)
        upsert_latest(target, feed_df, target)
    scans = get_operators_above_scans(written_plans, "fact_loans.parquet")
    joined_scans = [operators for operators in scans if "Join" in operators]
    assert len(joined_scans) == 2 and not any(
        "Exchange" in operators for operators in joined_scans
    )
    assert target.loan_buckets() == written_warehouse.loan_buckets()
    assert len(target.read(FACT).inputFiles()) <= target.loan_buckets().count
    assert sorted_rows(target.read(FACT), "loan_id") == [(n,) for n in range(1, 61)]
    assert not any(
        table.name.startswith("lendkit_") for table in spark.catalog.listTables()
    )
