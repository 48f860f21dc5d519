"""Tests for the web service, landing zone and control database. URLs and credentials are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest

from nightaudit.functions.dates import Period
from nightaudit.jobs.exports import archive_payloads, export_payloads
from nightaudit.plans.bronze import PAYLOAD_COLUMNS, parse_landed_files
from nightaudit.queries import sql
from nightaudit.queries.landing import payload_json_export
from nightaudit.sources.json_folders import read_json_tree
from nightaudit.sources.landing import LandingZone
from tests.comparison import run_sql
from tests.samples import make_df, hotel, make_landed_file, payload, collect_tuples

MARCH_5 = date(2024, 3, 5)
MARCH_6 = date(2024, 3, 6)
REQUEST = {
    "endpoint_url": "https://feeds.test.example/daily?v=1",
    "request_date": MARCH_5,
    "auth_method": "API_KEY",
    "params_json": '{"site": "café"}',
}


def test_replacing_bundled_files_preserves_other_files(spark, tmp_path):
    def make_files_df(*entries):
        path_template = "hotel_id={}/year=2024/month=03/day={}/metrics.json"
        return make_df(
            spark,
            "landed_files",
            *(
                make_landed_file(path_template.format(*key), body)
                for *key, body in entries
            ),
        )

    zone = LandingZone(spark, str(tmp_path / "landing"))
    zone.replace(
        make_files_df(("A", "05", "earlier day"), ("A", "06", "old"), ("B", "06", "")),
        Period(MARCH_5, MARCH_6),
    )
    zone.replace(make_files_df(("A", "06", "new\nlines")), Period(MARCH_6, MARCH_6))
    assert collect_tuples(zone.files(Period(MARCH_5, MARCH_6)), "body") == [
        ("",),
        ("earlier day",),
        ("new\nlines",),
    ]


def test_read_json_tree_skips_partition_discovery(spark, tmp_path):
    (tmp_path / "id=folder" / "deeper").mkdir(parents=True)
    (tmp_path / "id=folder" / "deeper" / "a.json").write_text(
        '{"id": 1, "size": 2}\n{"id": 1.5, "ID": "twin"}\n'
    )
    records_df = read_json_tree(spark, str(tmp_path), as_text=["id", "absent"])
    assert records_df.dtypes == [
        ("id", "string"),
        ("absent", "string"),
        ("size", "bigint"),
    ]
    assert collect_tuples(records_df) == [("1", None, 2), ("1.5", None, None)]


def test_archive_writes_json_and_handles_duplicate_and_case_variant_keys_at_any_depth(
    spark, tmp_path
):
    bodies = [
        '{"hotel_id": "A", "walkins": 1, "walkins": 2}',
        '{"hotel_id": "x", "hotel_id": "A", "HOTEL_ID": "y", "audit": {"by": 1, "by": 2}}',
        '{"hotel_id": "B",\n "audit": {"By": 2}, "Walkins_": [], "": 1, "_corrupt_record": 5}',
        "{}",
        "[]",
    ]
    records_df = archive_payloads(
        make_df(
            spark, "landed_files", *(make_landed_file(body, body) for body in bodies)
        ),
        str(tmp_path),
    )
    assert collect_tuples(records_df, "hotel_id", "walkins") == [
        (None, None),
        ("A", None),
        ("A", 2),
        ("B", None),
    ]
    assert {file.suffix for file in tmp_path.glob("year=*/month=*/part-*")} == {".json"}


def test_exported_payloads_round_trip_to_silver(spark, odd_dir):
    silver_rows = (
        run_sql(sql.build_statement("silver_daily_web_metrics"), odd_dir)
        .select(PAYLOAD_COLUMNS)
        .to_pylist()
    )
    expected = {
        (row["hotel_id"], row["metric_date"]): row
        | {"metric_date": str(row["metric_date"])}
        for row in silver_rows
    }
    exported_rows = collect_tuples(payload_json_export(spark, odd_dir))
    assert len(exported_rows) == len(expected)
    for hotel_id, day, *partition_values, record in exported_rows:
        assert partition_values == str(day).split("-")
        assert list(json.loads(record).items()) == list(expected[hotel_id, day].items())


def test_export_overwrites_only_affected_date_partitions(spark, tmp_path):
    def export(*bodies):
        files_df = make_df(
            spark, "landed_files", *(make_landed_file(body, body) for body in bodies)
        )
        return collect_tuples(
            export_payloads(parse_landed_files(files_df), str(tmp_path)),
            "hotel_id",
            "metric_date",
        )

    export(payload("old", "2024-03-05"), payload("old", "2024-03-06"))
    assert export(payload("new", "2024-03-06")) == [("new", MARCH_6), ("old", MARCH_5)]
