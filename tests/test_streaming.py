"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate

import pytest

from paytally.queries import QUERIES
from paytally.sources.landed import read_source
from paytally.sources.schemas import KNOWN_SOURCES, SOURCES
from paytally.sources.tables import Table
from paytally.sources.versions import Versions
from tests.support import plain_csv
from tests.support.odd_shop import generate_edge_case_tables
from tests.support.tables import (
    add_rows,
    assert_rows,
    make_item,
    order,
    make_payment,
    read_rows,
    settings,
    run_reference_sql,
    write_tables,
)

START = datetime(2024, 1, 1)

STREAMED_TABLES = {
    "stream_reconciliation": ["order_items", "order_payments"],
    "stream_underpaid_queue": ["payment_updates"],
    "stream_daily_payment_volume": ["payment_updates"],
    "stream_quality_gate": ["order_payments"],
    "stream_refund_watch": ["order_updates", "payment_updates"],
    "stream_payment_bursts": ["payment_updates"],
    "stream_land_sources": ["csv_files"],
}


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    """Return a function that runs a query on three shuffled batches, failing the second right after a table commit."""
    original_publish = Versions.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    def run_query(name):
        tables = generate_edge_case_tables(seed=3)
        streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
        root = write_tables(tmp_path / "in", **tables)
        output_dir = str(tmp_path / "out")
        for batch_index in range(3):
            for table, rows in streamed_tables.items():
                add_rows(
                    root,
                    table,
                    random.Random(0).sample(rows, len(rows))[batch_index::3],
                )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="stopped by the test"
                ):
                    patch.setattr(Versions, "publish", publish_then_fail)
                    QUERIES[name](spark, root, output_dir)
            else:
                result_df = QUERIES[name](spark, root, output_dir)
        return result_df, root, output_dir

    return run_query


@pytest.mark.parametrize(
    "name",
    [
        "stream_underpaid_queue",
        "stream_quality_gate",
        "stream_refund_watch",
        "stream_payment_bursts",
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(run_in_pieces, name):
    result_df, root, _ = run_in_pieces(name)
    assert not result_df.isEmpty()
    assert_rows(result_df, run_reference_sql(root, name))


def test_stream_reconciliation_routes_null_order_ids_to_unassigned(
    spark, run_in_pieces
):
    result_df, root, output_dir = run_in_pieces("stream_reconciliation")
    assert_rows(result_df, run_reference_sql(root, "stream_reconciliation"))
    unassigned = [
        (name,)
        for name in ("order_items", "order_payments")
        for row in read_rows(root, name)
        if row["order_id"] is None
    ]
    assert_rows(
        spark.read.parquet(f"{output_dir}/unassigned").select("source_name"), unassigned
    )


def test_late_postings_are_deduplicated_into_side_table(spark, run_in_pieces):
    result_df, root, output_dir = run_in_pieces("stream_daily_payment_volume")
    assert_rows(result_df, run_reference_sql(root, "stream_daily_payment_volume"))
    postings = [
        row
        for row in read_rows(root, "payment_updates")
        if row["change_kind"] != "delete"
    ]
    late_postings = {
        tuple(row.values())
        for row in postings
        if row["received_at"] - row["changed_at"] > timedelta(hours=24)
    }
    assert_rows(Table(spark, f"{output_dir}/late").read(), late_postings)


def expected_ledger_rows(files):
    for file in files:
        is_known = file["source_name"] in KNOWN_SOURCES
        records = plain_csv.read(file["csv_text"])[1] if is_known else []
        null_count = sum(
            value is None for record in records for value in record.values()
        )
        yield file["file_id"], file["source_name"], (
            "landed" if is_known else "ignored"
        ), len(records), null_count


def test_each_file_is_ingested_exactly_once(spark, run_in_pieces):
    ledger_df, root, output_dir = run_in_pieces("stream_land_sources")
    files = read_rows(root, "csv_files")
    assert_rows(ledger_df, expected_ledger_rows(files))
    for source, columns in SOURCES.items():
        records = plain_csv.parse_records(files, source, columns)
        assert_rows(
            read_source(spark, output_dir, source),
            [tuple(record.values())[1:] for record in records],
        )


def test_new_files_in_raw_folder_are_ingested_once(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    (raw_dir / "orders").mkdir(parents=True)
    (raw_dir / "notes.csv").write_text("note\nnot a source\n")
    for filename, csv_text in {
        "day 1.csv": "order_id\no1\n",
        "day [2].csv": "customer_id,order_id\nNA,o2\nc3,o3\n",
    }.items():
        (raw_dir / "orders" / filename).write_text(csv_text)
        ledger_df = QUERIES["stream_land_sources"](spark, str(raw_dir), output_dir)
    expected = [
        ("orders", "landed", 1, 0),
        ("orders", "landed", 2, 1),
        ("notes.csv", "ignored", 0, 0),
    ]
    assert_rows(ledger_df.drop("file_id"), expected)
    orders_df = read_source(spark, output_dir, "orders").select(
        "order_id", "customer_id"
    )
    assert_rows(orders_df, [("o1", None), ("o2", None), ("o3", "c3")])


def test_history_compaction_preserves_results(run_in_pieces, monkeypatch):
    monkeypatch.setattr("paytally.sources.tables.MAX_APPENDED_FOLDERS", 1)
    result_df, root, _ = run_in_pieces("stream_refund_watch")
    assert_rows(result_df, run_reference_sql(root, "stream_refund_watch"))


def test_ledger_lists_every_input_file(spark, any_root):
    assert_rows(
        QUERIES["stream_land_sources"](spark, any_root),
        expected_ledger_rows(read_rows(any_root, "csv_files")),
    )


@pytest.fixture
def appended_plans(monkeypatch):
    """Capture the optimized plan of the latest append to each table, keyed by table name."""
    plans, original_append = {}, Table.append

    def record_plan_and_append(table, rows, batch):
        plans[table.location.rpartition("/")[2]] = (
            rows._jdf.queryExecution().optimizedPlan().toString()
        )
        return original_append(table, rows, batch)

    monkeypatch.setattr(Table, "append", record_plan_and_append)
    return plans


@pytest.mark.parametrize("longest", [30, 2**20], ids=["some_long", "none_long"])
def test_large_files_are_split_once_for_all_tables(
    spark, as_if_large, appended_plans, tmp_path, monkeypatch, longest
):
    monkeypatch.setattr("paytally.sources.csv_folder.WHOLE_FILE_BYTES", longest)
    monkeypatch.setattr("paytally.sources.csv_folder.LINES_PER_PIECE", 2)
    # Synthetic test files.
    csv_text = '\ufefforder_id,order_approved_at\r\no1,bad\r\n\r\n"o\n2",NA\r\n,\r\no1,bad\r\no3,2023-01-01'
    file_rows = [
        (1, "orders", csv_text),
        (2, "orders", csv_text),
        (3, "orders", "order_id\no4\n"),
        (4, "sellers", "seller_id,seller_city,seller_state\n"),
        *(
            (5 + i, name, csv_text + '"')
            for i, name in enumerate(["", None, "Orders", "a/b=c" * 99])
        ),
    ]
    files = [
        dict(zip(("file_id", "source_name", "csv_text"), row)) for row in file_rows
    ]
    root = write_tables(tmp_path / "in", csv_files=files)
    output_dir = str(tmp_path / "out")
    assert_rows(
        QUERIES["stream_land_sources"](spark, root, output_dir),
        expected_ledger_rows(files),
    )
    records = plain_csv.parse_records(files, "orders", SOURCES["orders"])
    assert_rows(
        read_source(spark, output_dir, "orders", extra_columns=True).drop("_misfits"),
        records,
    )
    assert appended_plans["raw_orders"].count("InMemoryRelation") == 1
    assert not any("Rebalance" in plan for plan in appended_plans.values())


def test_ledger_scans_batch_once_with_edge_case_files(
    spark, at_either_scale, appended_plans, tmp_path
):
    # Synthetic test files.
    file_rows = [
        (1, "orders", "order_id,customer_id\no1,NA\n"),
        (1, "orders", "order_id,customer_id\no1,NA\n"),
        (2, "orders", ""),
        (3, "notes", 'note\n"unclosed'),
        (None, "orders", "order_id,customer_id\no2,c2\n"),
        (None, "scraps", "order_id,customer_id\n"),
    ]
    files = [
        dict(zip(("file_id", "source_name", "csv_text"), row)) for row in file_rows
    ]
    ledger_df = QUERIES["stream_land_sources"](
        spark, write_tables(tmp_path, csv_files=files)
    )
    expected_landed = [
        (1, "orders", "landed", 2, 2),
        (2, "orders", "landed", 0, 0),
        (None, "scraps", "landed", 1, 0),
    ]
    assert_rows(ledger_df, [*expected_landed, (3, "notes", "ignored", 0, 0)])
    assert appended_plans["ledger"].count("InMemoryRelation") == 1


def make_updates_at(*minutes):
    updates = [
        {"update_id": minute, "changed_at": START + timedelta(minutes=minute)}
        for minute in minutes
    ]
    return [
        update | {"received_at": START, "change_kind": "upsert"} | make_payment("o", 1)
        for update in updates
    ]


@pytest.fixture
def bursts_after(spark, tmp_path):
    """Return a function that processes new updates and returns the start time and size of every burst so far."""
    root = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def process_updates(updates):
        add_rows(root, "payment_updates", updates)
        return QUERIES["stream_payment_bursts"](spark, root, output_dir).select(
            "started_at", "update_count"
        )

    return process_updates


def test_late_update_merges_two_bursts(bursts_after):
    assert_rows(
        bursts_after(make_updates_at(0, 1, 2, 62, 63, 64)),
        [(START, 3), (START + timedelta(minutes=62), 3)],
    )
    assert_rows(bursts_after(make_updates_at(32, 0)), [(START, 7)])


def test_long_session_keeps_start_time_across_batches(bursts_after):
    assert_rows(bursts_after(make_updates_at(0, 30)), [])
    assert_rows(bursts_after(make_updates_at(*range(60, 301, 30))), [(START, 11)])
    assert_rows(bursts_after(make_updates_at(330)), [(START, 12)])
    assert_rows(bursts_after(make_updates_at(361)), [(START, 12)])


def test_bursts_match_reference_sql_with_out_of_order_updates(spark, tmp_path):
    rng = random.Random(5)
    minutes = list(accumulate(rng.choices([0, 1, 10, 30, 30, 31, 200], k=240)))
    batches = defaultdict(list)
    for update_id, minute in enumerate(minutes):
        changed_at = START + timedelta(minutes=minute)
        update = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": START,
            "change_kind": "upsert",
        }
        lag = rng.choice([0, 0, 0, 0, 3, 12])
        batches[(update_id + lag) // 45].append(
            update | make_payment(rng.choice("aaaaab"), 1, number=update_id % 3)
        )
    root = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for _, updates in sorted(batches.items()):
        add_rows(root, "payment_updates", updates)
        assert_rows(
            QUERIES["stream_payment_bursts"](spark, root, output_dir),
            run_reference_sql(root, "stream_payment_bursts"),
        )


def count_scanned_rows(spark, action):
    """Run an action and return the number of rows read from files across all of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_latest_job_id():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().jobId()

    previous_job_id = get_latest_job_id()
    action()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(previous_job_id + 1, get_latest_job_id() + 1))
    # In a long session, Spark evicts skipped stages first, even recent ones. They read no rows, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "name", ["stream_underpaid_queue", "stream_quality_gate", "stream_refund_watch"]
)
def test_small_batch_scan_does_not_scale_with_table_size(spark, tmp_path, name):
    def make_refund(update_id, order_id):
        cdc_metadata = {
            "update_id": update_id,
            "changed_at": START,
            "received_at": START,
            "change_kind": "delete",
        }
        return cdc_metadata | make_payment(order_id, None)

    rows_scanned = {}
    for size in (2000, 20_000):
        order_ids = [f"o{i}" for i in range(size)]
        root = write_tables(
            tmp_path / f"in{size}",
            orders=map(order, order_ids),
            order_items=[make_item(order_id, 10) for order_id in order_ids],
            order_payments=[make_payment(order_id, 9) for order_id in order_ids],
            payment_updates=[make_refund(*id_pair) for id_pair in enumerate(order_ids)],
        )
        run_query = partial(QUERIES[name], spark, root, str(tmp_path / f"out{size}"))
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "500"}):
            run_query()
            add_rows(root, STREAMED_TABLES[name][-1], [make_refund(size, "o7")])
            rows_scanned[size] = count_scanned_rows(spark, run_query)
    assert 0 < rows_scanned[20_000] <= 1.5 * rows_scanned[2000] < 20_000 / 4
