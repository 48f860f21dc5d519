"""Tests that streaming jobs produce the same tables regardless of run boundaries or interruptions."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nightaudit.jobs.medallion import Medallion
from nightaudit.jobs.replay import replay_runs, scheduled_run_times
from nightaudit.plans.bronze import (
    BRONZE,
    BRONZE_PROBLEMS,
    HOTEL_DAY_KEYS,
    parse_landed_files,
    extract_hotel_day_keys,
)
from nightaudit.plans.layers import Layers
from nightaudit.plans.silver import SILVER_PAYLOADS
from nightaudit.queries import sql
from nightaudit.queries.streams import stream_dedup_bounded_state
from nightaudit.session import setting
from nightaudit.sources.inputs import Inputs
from nightaudit.sources.warehouse import TableVersion
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming import ingest
from nightaudit.streaming.booking_rollup import LIVE_ROLLUP, maintain_booking_rollup
from nightaudit.streaming.corrected_gold import CORRECTED_GOLD, maintain_corrected_gold
from nightaudit.streaming.dedup import (
    DEDUPLICATED_PAYLOADS,
    deduplicate_resends,
    append_first_payloads,
)
from nightaudit.streaming.monitor import monitor_feed
from nightaudit.streaming.runner import run_and_publish, get_or_create_version
from nightaudit.streaming.segment_kpis import LIVE_SEGMENTS, maintain_segment_kpis
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.samples import (
    at,
    make_change,
    make_df,
    hotel,
    make_landed_file,
    make_edge_case_tables,
    payload,
    reservation,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest append to each table, keyed by table name."""
    plans, original_append = {}, TableVersion.append

    def record_and_append(version, rows, batch):
        if not version.has_batch(batch):
            plans[version.spec.name] = get_physical_plan(rows)
        original_append(version, rows, batch)

    monkeypatch.setattr(TableVersion, "append", record_and_append)
    return plans


def land_and_stream_files(spark, input_dir, *files):
    """Append files to the landed_files table in input_dir and return the table as a stream."""
    return Inputs(spark, write_tables(input_dir, landed_files=list(files))).stream(
        "landed_files"
    )


def refresh_silver_payloads(warehouse, layers, stream):
    return Medallion(warehouse).refresh_payloads(stream)


def corrected_gold(warehouse, layers, stream):
    Medallion(warehouse).refresh_hotels(layers.inputs.read("hotels"), "unchanged")
    Medallion(warehouse).refresh_reservations(
        layers.inputs.read("reservations"), "unchanged"
    )
    return maintain_corrected_gold(warehouse, stream)


def segment_kpis(warehouse, layers, stream):
    Medallion(warehouse).refresh_hotels(layers.inputs.read("hotels"), "unchanged")
    return maintain_segment_kpis(warehouse, stream)


def feed_health(warehouse, layers, stream):
    return monitor_feed(warehouse, stream)


def booking_rollup(warehouse, layers, stream):
    return maintain_booking_rollup(
        warehouse, layers.inputs.read("reservations"), stream
    )


def test_multi_batch_rebuild_is_published_atomically(spark, warehouse, tmp_path):
    def rebuild(fail_on_batch):
        def write_batch(batch_df, batch_id):
            assert batch_id != fail_on_batch
            version.append(batch_df, batch_id)

        version = get_or_create_version(table, rebuild=True)
        run_and_publish(
            Inputs(spark, str(tmp_path)).stream("landed_files", batch_bytes=1),
            version,
            write_batch,
        )

    table = warehouse.table(TableSpec("copied_files"))
    table.replace(make_df(spark, "landed_files", make_landed_file("before", "")))
    for name in ("a", "b"):
        write_tables(tmp_path, landed_files=[make_landed_file(name, "")])
    with pytest.raises(StreamingQueryException):
        rebuild(fail_on_batch=2)
    assert collect_tuples(table.read(), "file_path") == [("before",)]
    rebuild(fail_on_batch=None)
    assert collect_tuples(table.read(), "file_path") == [("a",), ("b",)]


def test_bronze_ingests_files_once_and_evolves_schema_for_any_field_name(
    spark, warehouse, tmp_path
):
    def run_ingestion(run_id, *files):
        ingest.ingest_files(
            land_and_stream_files(spark, tmp_path, *files), bronze, run_id
        )
        ingest.append_parse_errors(bronze, errors_table)

    bronze = warehouse.table(BRONZE)
    errors_table = warehouse.table(BRONZE_PROBLEMS)
    run_ingestion(
        1, make_landed_file("a", payload(later=None)), make_landed_file("broken", "{")
    )
    run_ingestion(
        2,
        make_landed_file(
            "b",
            payload(
                later=1,
                note="x",
                **{"Hotel_ID": [1], "_source": {"k": 2}, "a.b `c": 1.5, "": True},
            ),
        ),
    )
    run_ingestion(
        3,
        make_landed_file(
            "c",
            payload(later="of another kind", note={"any": "value"}, **{"a.b `c": 2}),
        ),
    )
    run_ingestion(4)
    assert collect_tuples(ingest.build_added_column_report(bronze.read())) == [
        ("", "boolean", 2, 1, 3),
        ("Hotel_ID", "array", 2, 1, 3),
        ("_source", "struct", 2, 1, 3),
        ("a.b `c", "double", 2, 2, 2),
        ("later", "bigint", 2, 1, 3),
        ("note", "string", 2, 2, 2),
    ]
    bronze_df = spark.table(bronze.catalog_name).where("_ingested_ts IS NOT NULL")
    assert collect_tuples(
        bronze_df.selectExpr(
            "_file_path", "_run_id", "hotel_id", "note", "_rescued_body IS NOT NULL"
        )
    ) == [
        ("a", 1, "H-1", None, False),
        ("b", 2, "H-1", "x", False),
        ("broken", 1, None, None, True),
        ("c", 3, "H-1", '{"any":"value"}', True),
    ]
    assert collect_tuples(errors_table.read()) == [("broken", "*", "corrupt", "{")]


def test_bronze_adds_column_for_every_new_field(spark, warehouse, tmp_path):
    fields = {f"extra_{i}": i for i in range(1005)}
    bronze = warehouse.table(BRONZE)
    ingest.ingest_files(
        land_and_stream_files(
            spark,
            tmp_path,
            make_landed_file("a", payload(**fields)),
            make_landed_file("b", payload()),
        ),
        bronze,
    )
    assert collect_tuples(ingest.build_added_column_report(bronze.read())) == sorted(
        (name, "bigint", 1, 1, 1) for name in fields
    )


def test_out_of_order_micro_batches_produce_same_schema_and_silver_rows(
    spark, warehouse, tmp_path
):
    for name, hour, extra in (
        ("second", "06", 1),
        ("first", "05", 2.5),
        ("third", "07", 3),
    ):
        write_tables(
            tmp_path,
            landed_files=[
                make_landed_file(name, payload(extra=extra), f"2024-03-06 {hour}:00")
            ],
        )
    medallion = Medallion(warehouse)
    silver_df = medallion.refresh_payloads(
        Inputs(spark, str(tmp_path)).stream("landed_files", batch_bytes=1)
    )
    assert medallion.bronze.current().last_batch() == 3
    assert collect_tuples(medallion.bronze.read(), "extra") == [(1.0,), (2.5,), (3.0,)]
    assert collect_tuples(silver_df, "_file_path") == [("first",)]


def test_silver_includes_late_rows_with_older_ingestion_timestamps(spark, warehouse):
    bronze = warehouse.table(BRONZE)
    silver = warehouse.table(SILVER_PAYLOADS)
    version = bronze.next_version()
    for batch_id, hour in enumerate(["12", "13", "03"], start=1):
        batch_df = parse_landed_files(
            make_df(spark, "landed_files", make_landed_file(hour, payload(f"H-{hour}")))
        )
        version.append(
            batch_df.selectExpr(
                "*", f"timestamp'2024-03-06 {hour}:00:00Z' AS _ingested_ts"
            ),
            batch_id,
        )
        version.publish()
        append_first_payloads(bronze, silver)
    assert collect_tuples(spark.table(silver.catalog_name), "hotel_id") == [
        ("H-03",),
        ("H-12",),
        ("H-13",),
    ]


def test_incremental_refresh_reads_only_affected_week_partitions(
    spark, warehouse, tmp_path, written_plans
):
    def refresh(day, **tables):
        inputs = Inputs(
            spark,
            write_tables(
                tmp_path,
                landed_files=[make_landed_file(day, payload(day=day))],
                **tables,
            ),
        )
        Medallion(warehouse).refresh_from(inputs)

    may_reservation = reservation("R-2", check_in="2024-05-08", check_out="2024-05-09")
    refresh(
        "2024-03-05",
        hotels=[hotel("H-1")],
        reservations=[reservation("R-1"), may_reservation],
    )
    refresh("2024-05-08")
    week_start_epoch_day = (at("2024-05-06") - at("1970-01-01")).days
    for table in ("silver_daily_web_metrics", "gold_hotel_daily_kpis"):
        assert re.search(
            rf"PartitionFilters: \[.*_week#\d+\) = {week_start_epoch_day}",
            written_plans[table],
        )
    assert collect_tuples(Medallion(warehouse).gold.read(), "reservations_count") == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize(
    ("job", "spec", "source", "row", "groups"),
    [
        (
            corrected_gold,
            CORRECTED_GOLD,
            "landed_files",
            make_landed_file("new", payload("H-7"), "2024-03-09"),
            1,
        ),
        (
            segment_kpis,
            LIVE_SEGMENTS,
            "landed_files",
            make_landed_file("new", payload("H-7", "2024-03-06")),
            1,
        ),
        (
            booking_rollup,
            LIVE_ROLLUP,
            "reservation_changes",
            make_change(9, "UPDATE", reservation("H-7")),
            2,
        ),
    ],
)
def test_incremental_batch_writes_only_affected_groups_without_rescanning_raw_tables(
    spark, warehouse, tmp_path, written_plans, job, spec, source, row, groups
):
    hotel_ids = [f"H-{i}" for i in range(50)]
    reservations = [reservation(id_, hotel_id=id_) for id_ in hotel_ids]
    files = [make_landed_file(id_, payload(id_)) for id_ in hotel_ids]
    hotels = [hotel(id_, market_segment=id_) for id_ in hotel_ids]
    layers = Layers(
        spark,
        write_tables(
            tmp_path, hotels=hotels, reservations=reservations, landed_files=files
        ),
    )
    assert job(warehouse, layers, layers.inputs.stream(source)).count() == 50
    written_plans.clear()
    write_tables(tmp_path, **{source: [row]})
    result_df = job(warehouse, layers, layers.inputs.stream(source))

    assert warehouse.table(spec).current().read([2]).count() == groups
    assert not any(
        re.search(r"/(reservations|hotels)\.parquet", plan)
        for plan in written_plans.values()
    )
    view_df = spark.table(
        f"{warehouse.namespace}.{spec.name.removesuffix('_revisions')}"
    )
    assert_same_rows(view_df.select(result_df.columns), result_df)


def test_live_rollup_preserves_precision_after_inserting_and_deleting_large_amount(
    spark, warehouse, tmp_path
):
    def run_rollup(*changes, rebuild=False):
        inputs = Inputs(
            spark, write_tables(tmp_path, reservation_changes=list(changes))
        )
        snapshot_df = make_df(
            spark, "reservations", reservation("R-1", total_revenue_eur=0.25)
        )
        rollup_df = maintain_booking_rollup(
            warehouse, snapshot_df, inputs.stream("reservation_changes"), rebuild
        )
        return collect_tuples(rollup_df, "booked_revenue_eur", "reservations_count")

    assert run_rollup(
        make_change(1, "INSERT", reservation("R-2", total_revenue_eur=1e27))
    ) == [(1e27, 2)]
    assert (
        run_rollup(make_change(2, "DELETE", {"reservation_id": "R-2"}))
        == run_rollup(rebuild=True)
        == [(0.25, 1)]
    )


def test_bronze_ingests_nested_files_once_including_empty_files(
    spark, warehouse, tmp_path
):
    def run_ingestion(run_id, **files):
        for name, text in files.items():
            (partition_dir / f"{name}.json").write_text(text)
        ingest.ingest_files(
            partial(ingest.stream_tree, str(tmp_path / "tree")), bronze, run_id
        )

    bronze = warehouse.table(BRONZE)
    partition_dir = tmp_path / "tree" / "hotel_id=from-path" / "year=2024"
    partition_dir.mkdir(parents=True)
    run_ingestion(1, lines=payload("from-body").replace(", ", ",\n"), empty="")
    run_ingestion(2, empty=payload("rewritten"), new=payload("new"))
    assert collect_tuples(
        bronze.read(), "_file_path", "_run_id", "is_corrupt", "hotel_id"
    ) == [
        ("hotel_id=from-path/year=2024/empty.json", 1, True, None),
        ("hotel_id=from-path/year=2024/lines.json", 1, False, "from-body"),
        ("hotel_id=from-path/year=2024/new.json", 2, False, "new"),
    ]


def test_run_times_align_to_interval_boundaries_and_skip_empty_intervals(spark):
    arrival_times = [
        "1969-12-31 23:00",
        "2024-03-06 00:00",
        "2024-03-06 23:59",
        "2024-03-09 05:00",
    ]
    archive_df = make_df(
        spark,
        "landed_files",
        *(make_landed_file(landed_at, "", landed_at) for landed_at in arrival_times),
    )
    assert scheduled_run_times(archive_df, timedelta(days=1)) == [
        at("2024-03-06"),
        at("2024-03-09"),
    ]


def test_dedup_state_persists_across_runs_until_expiry(spark, warehouse, tmp_path):
    dedup_table = warehouse.table(DEDUPLICATED_PAYLOADS)
    for files in (
        [make_landed_file("first", payload(), "2024-03-06 05:00")],
        [
            make_landed_file("resent", payload(), "2024-03-06 05:59"),
            make_landed_file("other hotel", payload("H-2"), "2024-03-06 09:00"),
        ],
        [make_landed_file("much later", payload(), "2024-03-06 09:30")],
    ):
        deduplicate_resends(
            parse_landed_files(land_and_stream_files(spark, tmp_path, *files)),
            dedup_table,
        )
    assert collect_tuples(dedup_table.read(), "_file_path") == [
        ("first",),
        ("much later",),
        ("other hotel",),
    ]


@pytest.mark.parametrize("weeks", [5000, 12])
def test_dedup_emits_each_hotel_day_at_least_once_and_at_most_hourly(
    spark, odd_dir, weeks
):
    arrivals_by_key = defaultdict(list)
    for row in run_sql(sql.build_statement("bronze_web_metrics"), odd_dir).to_pylist():
        if row["hotel_id"] is not None and row["metric_date"] is not None:
            arrivals_by_key[row["hotel_id"], row["metric_date"]].append(
                row["landed_at"]
            )
    counts = collect_tuples(
        stream_dedup_bounded_state(spark, odd_dir, timedelta(weeks=weeks))
    )
    assert len(counts) == len(arrivals_by_key)
    for hotel_id, day, received_count, emitted_count in counts:
        eligible_arrivals = []
        for landed_at in sorted(arrivals_by_key[hotel_id, day]):
            eligible_arrivals += (
                [landed_at]
                if not eligible_arrivals
                or landed_at - eligible_arrivals[-1] >= timedelta(hours=1)
                else []
            )
        assert received_count == len(arrivals_by_key[hotel_id, day])
        assert 1 <= emitted_count <= len(eligible_arrivals)


def test_replay_writes_splittable_file_with_multiple_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nightaudit.jobs.replay.use_all_cores", lambda rows, key: rows)
    columns = (
        "string(id) AS file_path",
        "timestamp_seconds(id) AS landed_at",
        "sha2(string(id), 512) AS body",
    )
    with setting(
        spark, "spark.sql.parquet.compression.codec", "none"
    ), monkeypatch.context() as patch:
        patch.setattr(
            "nightaudit.jobs.replay.scratch_folder",
            lambda spark, purpose: str(tmp_path),
        )
        assert (
            len(
                list(
                    replay_runs(spark.range(0, 100_000, 1, 1).selectExpr(*columns), [])
                )
            )
            == 1
        )
    [file] = tmp_path.glob("inbox/*/*.parquet")
    assert pq.read_metadata(file).num_row_groups >= 4


def test_dedup_state_store_partitions_are_capped_at_core_count(
    spark, warehouse, tmp_path
):
    dedup_table = warehouse.table(DEDUPLICATED_PAYLOADS)
    num_cores = spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", str(num_cores + 3)):
        deduplicate_resends(
            parse_landed_files(
                land_and_stream_files(
                    spark, tmp_path, make_landed_file("first", payload())
                )
            ),
            dedup_table,
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(num_cores + 3)
    deduplicate_resends(
        parse_landed_files(
            land_and_stream_files(
                spark, tmp_path, make_landed_file("resent", payload())
            )
        ),
        dedup_table,
        stores=num_cores + 1,
    )
    assert (
        len(list(tmp_path.glob("warehouse/*/v*/_checkpoint/state/0/[0-9]*")))
        == num_cores
    )
    assert collect_tuples(dedup_table.read(), "_file_path") == [("first",)]


def test_extracted_hotel_day_keys_match_bronze_without_parsing_metrics(spark, odd_dir):
    files_df = Inputs(spark, odd_dir).read("landed_files")
    assert "rooms_occupied" not in get_physical_plan(extract_hotel_day_keys(files_df))
    assert collect_tuples(extract_hotel_day_keys(files_df)) == collect_tuples(
        parse_landed_files(files_df), *HOTEL_DAY_KEYS
    )
