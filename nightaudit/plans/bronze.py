"""Bronze layer: one typed row per landed file, including corrupt files and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when

from nightaudit.functions.dates import parse_date
from nightaudit.functions.json_text import extract_raw_field_texts
from nightaudit.operators.json_fields import Field, with_typed_fields
from nightaudit.operators.layout import use_all_cores
from nightaudit.sources.writer import TableSpec

# Identifies this feed to downstream consumers of bronze.
SOURCE_NAME = "mock_http_fanout"
HOTEL_DAY_KEYS = ("hotel_id", "metric_date")

BRONZE = TableSpec(
    "bronze_web_metrics",
    "Every file landed from the hotels' web service, typed, with its path and arrival time.",
    cluster_by=HOTEL_DAY_KEYS,
    spread_by="_file_path",
)
BRONZE_PROBLEMS = TableSpec(
    "bronze_problems", "The raw text of files and fields that bronze could not type."
)

# The fields in the web service's data contract, in source order.
PAYLOAD_FIELDS = (
    Field("hotel_id", "string"),
    Field("metric_date", "date"),
    Field("rooms_total", "bigint"),
    Field("rooms_occupied", "bigint"),
    Field("occupancy_rate", "double"),
    Field("adr_eur", "double"),
    Field("daily_revenue_eur", "double"),
    Field("walkins", "bigint"),
    Field("cancellations", "bigint"),
    Field("nps_responses", "bigint"),
    Field("nps_score", "double"),
    Field("source_endpoint", "string"),
    Field("ingested_at", "string"),
)
PAYLOAD_COLUMNS = tuple(field.column for field in PAYLOAD_FIELDS)
AUDIT_COLUMNS = ("_file_path", "landed_at", "_source")
BRONZE_COLUMNS = (*AUDIT_COLUMNS, "is_corrupt", *PAYLOAD_COLUMNS)
BRONZE_ONLY_COLUMNS = ("is_corrupt", "_rescued_body")


def parse_landed_files(
    files: DataFrame, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Parse landed files into typed columns. A field with a type mismatch becomes null without affecting the others.

    ``_rescued_body`` preserves the raw text of any file that is corrupt or has a type mismatch.
    """
    parsed = with_typed_fields(
        use_all_cores(files, "file_path"), "body", (*PAYLOAD_FIELDS, *extra_fields)
    )
    return parsed.selectExpr(
        "file_path AS _file_path",
        "landed_at",
        f"'{SOURCE_NAME}' AS _source",
        "is_corrupt",
        "fields.*",
        "CASE WHEN is_corrupt OR has_misfit THEN body END AS _rescued_body",
    )


def extract_hotel_day_keys(files: DataFrame) -> DataFrame:
    """Extract each file's ``hotel_id`` and ``metric_date`` as in bronze, without parsing the other fields."""
    key_fields = [field for field in PAYLOAD_FIELDS if field.name in HOTEL_DAY_KEYS]
    return with_typed_fields(
        use_all_cores(files, "file_path"), "body", key_fields
    ).select("fields.*")


def find_parse_errors(bronze: DataFrame) -> DataFrame:
    """Return one row, with the raw text, for each corrupt file and each payload field that failed to parse.

    Only the rescued bodies are parsed again.
    """
    rescued = bronze.where("_rescued_body IS NOT NULL").selectExpr(
        "_file_path AS file_path", "_rescued_body AS body"
    )
    date_columns = [field.name for field in PAYLOAD_FIELDS if field.kind == "date"]
    relaxed_fields = [
        replace(field, kind="string") if field.name in date_columns else field
        for field in PAYLOAD_FIELDS
    ]
    raw_values = when(
        ~col("is_corrupt"), extract_raw_field_texts("body", PAYLOAD_COLUMNS)
    )
    parsed = with_typed_fields(rescued, "body", relaxed_fields).withColumn(
        "texts", raw_values
    )

    errors = [_build_error_struct("*", "corrupt", "body", col("is_corrupt"))]
    for index, name in enumerate(PAYLOAD_COLUMNS):
        errors.append(
            _build_error_struct(
                name, "wrong_type", f"texts[{index}]", isnull(f"fields.{name}")
            )
        )
    for name in date_columns:
        errors.append(
            _build_error_struct(
                name,
                "bad_date",
                f"fields.{name}",
                isnull(parse_date(col(f"fields.{name}"))),
            )
        )
    return parsed.select("file_path", inline(array(*errors))).where(
        "raw_value IS NOT NULL"
    )


def _build_error_struct(
    field_name: str, error_type: str, value_expr: str, is_invalid: Column
) -> Column:
    return struct(
        lit(field_name).alias("field_name"),
        lit(error_type).alias("problem"),
        when(is_invalid, expr(value_expr)).alias("raw_value"),
    )
