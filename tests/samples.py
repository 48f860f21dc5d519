"""Test data factories and helpers. All records, including the intentionally corrupted ones, are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightaudit.sources.inputs import SCHEMAS

Record = dict[str, Any]

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_df(spark: SparkSession, schema: str, *rows: tuple | Record) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of a raw table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Append one Parquet file to each given raw table in ``data_dir`` and create any other missing tables empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            schema = pa.schema(
                (column, ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(","))
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def hotel(hotel_id: str | None, **values: Any) -> Record:
    """Build a hotel record with valid defaults, overridden by ``values``."""
    defaults = {
        "hotel_name": "Test Inn",
        "country": "XA",
        "destination": "Testville",
        "market_segment": "Urban",
    }
    return {
        "hotel_id": hotel_id,
        **defaults,
        "stars": 4,
        "rooms": 100,
        "active": True,
        **values,
    }


def reservation(reservation_id: str, **values: Any) -> Record:
    """Build a reservation record with valid defaults, overridden by ``values``."""
    stay_fields = {
        "booking_ts": "2024-02-01 10:00:00",
        "check_in": "2024-03-05",
        "check_out": "2024-03-07",
        "nights": 2,
    }
    sale_fields = {
        "channel": "DIRECT",
        "adr_eur": 100.0,
        "total_revenue_eur": 200.0,
        "status": "CONFIRMED",
    }
    return {
        "reservation_id": reservation_id,
        "hotel_id": "H-1",
        "guests": 2,
        **stay_fields,
        **sale_fields,
        **values,
    }


def make_change(
    change_seq: int, change_type: str, row: Record, commit_ts: str = "2024-06-08"
) -> Record:
    """Build a change data capture (CDC) record for ``row``."""
    return {
        "change_seq": change_seq,
        "change_type": change_type,
        "commit_ts": at(commit_ts),
        **row,
    }


def payload(hotel_id: Any = "H-1", day: Any = "2024-03-05", **values: Any) -> str:
    """Build a JSON payload with valid defaults, overridden by ``values``."""
    room_metrics = {"rooms_total": 100, "rooms_occupied": 50, "occupancy_rate": 0.5}
    revenue_metrics = {"adr_eur": 100.0, "daily_revenue_eur": 5000.0}
    guest_metrics = {
        "walkins": 1,
        "cancellations": 2,
        "nps_responses": 9,
        "nps_score": 60.5,
    }
    metadata = {"source_endpoint": "https://feeds.test.example", "ingested_at": None}
    return json.dumps(
        {
            "hotel_id": hotel_id,
            "metric_date": day,
            **room_metrics,
            **revenue_metrics,
            **guest_metrics,
            **metadata,
            **values,
        }
    )


def make_landed_file(
    file_path: str, body: str, landed_at: str = "2024-03-06 05:00"
) -> Record:
    """Build a record for the ``landed_files`` table."""
    return {"file_path": file_path, "landed_at": at(landed_at), "body": body}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate all raw tables from small value sets to produce key collisions, sort ties and boundary values."""
    generator = _EdgeCaseRowGenerator(random.Random(seed))
    return {
        "hotels": generator.repeated(
            [
                generator.hotel(hotel_id)
                for hotel_id in generator.KNOWN + generator.KNOWN[1:4]
            ]
        ),
        "destinations_geo": [
            dict(
                destination=name,
                country_iso2="XA",
                country_iso3="XAA",
                country_name="Testland",
                lat=1.5,
                lon=-2.5,
            )
            for name in ("Testville", "Île Testée", "Nowhere")
        ],
        "control_endpoints": [
            generator.endpoint(index, hotel_id)
            for index, hotel_id in enumerate(generator.IDS)
        ],
        "reservations": generator.repeated(
            [generator.reservation() for _ in range(500)]
        ),
        "landed_files": [generator.landed_file(index) for index in range(700)],
        "endpoint_responses": [
            generator.response(index)
            for index in generator.random.sample(range(1000), 300)
        ],
        "hotel_changes": generator.log(
            [generator.hotel(generator.one(*generator.IDS)) for _ in range(40)],
            "hotel_id",
        ),
        "reservation_changes": generator.log(
            [generator.reservation() for _ in range(150)], "reservation_id"
        ),
    }


class _EdgeCaseRowGenerator:
    KNOWN = [
        "H-1000000",
        "H-2",
        "H-2-b",
        "H/3 %é+",
        "H-4",
        "H-5",
        "H-6",
        "\U0001f3e8",
        "Ｈ-8",
    ]
    IDS = [*KNOWN, "h-2", "H-2 ", "H-404"]
    DAYS = [
        *(
            "2023-12-25",
            "2023-12-31",
            "2024-01-01",
            "2024-02-29",
            "2024-03-31",
            "2024-04-08",
            "2024-04-30",
        ),
        *(
            "2024-05-07",
            "2024-05-08",
            "2024-05-09",
            "2024-05-30",
            "2024-05-31",
            "2024-06-03",
            "2024-06-06",
        ),
    ]
    BAD_DAYS = [
        None,
        "",
        "2024-02-30",
        "2024-3-5",
        "2024-05-31 ",
        "2024-05-31\n",
        "0000-01-01",
        "17/03/2024",
    ]
    BROKEN_BODIES = [
        "",
        "null",
        "[]",
        '"try later"',
        "<html>\n502</html>",
        '{"hotel_id": "H-2"',
        "{}",
        "{} {}",
    ]

    def __init__(self, source: random.Random) -> None:
        self.random = source

    def one(self, *values: Any) -> Any:
        return self.random.choice(values)

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return self.one(*edge_cases) if self.random.random() < 0.15 else default

    def repeated(self, rows: list[Record]) -> list[Record]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def instant(self, day: str) -> datetime:
        delay = timedelta(
            days=self.one(0, 1, 1, 1, 40),
            microseconds=self.one(-1, 0, 0, 1, 1_900_000_000),
        )
        return at(self.one(*[day] * 30, "1970-01-01")) + delay

    def hotel(self, hotel_id: str) -> Record:
        return hotel(
            hotel_id,
            hotel_name=self.one(" Test Inn ", "Test Inn", "\tZum Test\xa0", "", None),
            country=self.mostly(self.one("XA", "XB", "XC"), "xa", "", None),
            destination=self.one("Testville", "Île Testée", "testville", None),
            market_segment=self.one(
                "Urban", "All-Inclusive", "Family Resort", "Wellness", "urban", None
            ),
            stars=self.one(3, 4, 5, 5, None),
            rooms=self.mostly(self.one(8, 100, 200), 0, -1, None),
            active=self.mostly(True, False, None),
        )

    def endpoint(self, index: int, hotel_id: str) -> Record:
        return {
            "hotel_id": hotel_id,
            "endpoint_url": f"https://feeds.test.example/{index // 2}",
            "auth_method": self.one("OAUTH2", "", None),
            "params_json": self.one(
                '{"site": "café "}', '{"cut', " " + "long " * 8_000, None
            ),
            "active": self.mostly(True, False, None),
        }

    def reservation(self) -> Record:
        check_in = self.one(*self.DAYS)
        check_out = date.fromisoformat(check_in) + timedelta(
            self.mostly(self.one(1, 3), -1, 0, 400)
        )
        return reservation(
            self.one(
                "R-hot",
                f"R-{self.random.randrange(400)}",
                f"R-{self.random.randrange(400)}",
            ),
            hotel_id=self.one(*self.IDS, *self.IDS[:1] * 6, None),
            booking_ts=self.mostly(
                "2023-12-01 09:00:00", "2025-01-01 00:00:00", "soon", None
            ),
            check_in=self.mostly(check_in, *self.BAD_DAYS),
            check_out=self.mostly(str(check_out), *self.BAD_DAYS),
            guests=self.one(1, 4, None),
            channel=self.mostly(self.one("DIRECT", "TUI"), "direct", "", None),
            adr_eur=self.mostly(self.one(80.0, 99.99, 250.5), 0.0, -1.0, None),
            total_revenue_eur=self.mostly(self.one(100.1, 1234.56), 0.0, -5.0, None),
            status=self.one(
                *["CONFIRMED"] * 6,
                "CANCELLED",
                "cancelled ",
                "Checked-In",
                "ßtraße",
                " ",
                None,
            ),
        )

    def body(self, hotel_id: str, day: str) -> str:
        extra_fields = (
            {"no_shows": self.one(1, 2, None), "audit": self.one({"shift": 1}, {})}
            if day > "2024-03"
            else {}
        )
        drifted_fields = (
            {"no_shows": self.one(1, 1.5), "Walkins": self.one("a", 3), "areas": []}
            if day > "2024-05"
            else {}
        )
        text = payload(
            self.mostly(hotel_id, *self.IDS, None, 7),
            self.mostly(
                day,
                "2042-05-05",
                "0001-01-01",
                "1582-10-10",
                "9999-12-31",
                20240531,
                *self.BAD_DAYS,
            ),
            rooms_total=self.mostly(100, 0, "100", None),
            rooms_occupied=self.mostly(self.one(4, 50, 90), 0, 2.5, None),
            occupancy_rate=self.mostly(self.one(0.5, 0.501, 0.9), 0, 1, 1.01, -1, None),
            adr_eur=self.mostly(self.one(100.0, 120.25), "99,5", None),
            daily_revenue_eur=self.mostly(
                self.one(100.5, 4250.0, 5000.0, 5001), 0, -0.001, -9.0, None
            ),
            cancellations=self.one(0, 30, 31, [1, {"a": "é"}], True, None),
            nps_score=self.one(-20, 50.0, 55, 71.3, "n/a", None),
            **(extra_fields | drifted_fields),
        )
        return self.mostly(
            text,
            *self.BROKEN_BODIES,
            text.replace(", ", ",\r\n  ") + "\n",
            text + " trailing",
        )

    def landed_file(self, index: int) -> Record:
        hotel_id = self.one(*self.IDS)
        day = self.one(*self.DAYS)
        partition_path = (
            f"hotel_id={hotel_id}/year={day[:4]}/month={day[5:7]}/day={day[8:]}"
        )
        directory = self.mostly(
            partition_path,
            "uploads",
            "hotel_id=/year=2024/month=01/day=01",
            partition_path[:-2] + "32",
        )
        path = f"{directory}/m-{index}.json"
        return {
            "file_path": path,
            "landed_at": self.instant(day),
            "body": self.body(hotel_id, day),
        }

    def response(self, response_id: int) -> Record:
        day = self.one(*self.DAYS[5:])
        return {
            "response_id": response_id,
            "endpoint_url": f"https://feeds.test.example/{self.random.randrange(6)}",
            "request_date": date.fromisoformat(day),
            "http_status": self.one(
                200, 200, 200, 204, 404, 429, 500, 599, 600, None, None
            ),
            "body": self.mostly(self.body(self.one(*self.IDS), day), None),
        }

    def log(self, rows: list[Record], key_column: str) -> list[Record]:
        changes = []
        for index, row in enumerate(rows):
            change_type = self.one("INSERT", "UPDATE", "UPDATE", "DELETE", "delete")
            cdc_metadata = {
                "change_seq": index * 10,
                "change_type": change_type,
                "commit_ts": self.instant(self.one(*self.DAYS)),
            }
            changes.append(
                cdc_metadata
                | ({key_column: row[key_column]} if change_type == "DELETE" else row)
            )
        return self.repeated(changes)
