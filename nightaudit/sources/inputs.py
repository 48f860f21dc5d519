"""Raw input tables from the hotel chain's source systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_HOTEL_SCHEMA = (
    "hotel_id string, hotel_name string, country string, destination string, market_segment string, "
    "stars bigint, rooms bigint, active boolean"
)
_RESERVATION_SCHEMA = (
    "reservation_id string, hotel_id string, booking_ts string, check_in string, check_out string, guests bigint, "
    "nights bigint, channel string, adr_eur double, total_revenue_eur double, status string"
)
_CHANGE_SCHEMA = "change_seq bigint, change_type string, commit_ts timestamp"

SCHEMAS = {
    "hotels": _HOTEL_SCHEMA,
    "destinations_geo": (
        "destination string, country_iso2 string, country_iso3 string, country_name string, lat double, lon double"
    ),
    "reservations": _RESERVATION_SCHEMA,
    "control_endpoints": "hotel_id string, endpoint_url string, auth_method string, params_json string, active boolean",
    "landed_files": "file_path string, landed_at timestamp, body string",
    "endpoint_responses": "response_id bigint, endpoint_url string, request_date date, http_status bigint, body string",
    "hotel_changes": f"{_CHANGE_SCHEMA}, {_HOTEL_SCHEMA}",
    "reservation_changes": f"{_CHANGE_SCHEMA}, {_RESERVATION_SCHEMA}",
}


# Cap the input bytes per micro-batch so an interrupted backlog loses little work and each batch can be cached.
MAX_BATCH_BYTES = 64 << 30


def get_batch_limit_options(batch_bytes: int | None) -> dict[str, int]:
    """Return file stream options that limit bytes per micro-batch. A batch always includes at least one file."""
    return {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each table in ``SCHEMAS`` as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, batch_bytes: int | None = MAX_BATCH_BYTES) -> DataFrame:
        """Stream a table's existing and new Parquet files. Without a limit, all pending files form one micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **get_batch_limit_options(batch_bytes)
        )
        # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
        return reader.parquet(self._path(f"{{{name}}}"))

    def stamp(self, *names: str) -> str:
        """Return a fingerprint that changes when any file in these tables is added, removed or rewritten.

        Only file metadata is read.
        """
        files = self.spark.read.load(
            [self._path(name) for name in names], "binaryFile", recursiveFileLookup=True
        )
        [digest] = files.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()
        return f"files-{digest}"

    def add(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        df.write.mode("append").parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
