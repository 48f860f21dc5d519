"""Ingest landed files into bronze, evolving the schema as new payload fields appear."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import cache
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from nightaudit.operators.json_fields import (
    Field,
    count_json_types,
    resolve_field_types,
)
from nightaudit.operators.layout import (
    cached,
    repartition_for_tasks,
    materialize,
    use_all_cores,
)
from nightaudit.plans.bronze import (
    PAYLOAD_COLUMNS,
    parse_landed_files,
    find_parse_errors,
)
from nightaudit.sources.file_tree import FILES_PER_TASK, list_files, with_bodies
from nightaudit.sources.inputs import MAX_BATCH_BYTES
from nightaudit.sources.warehouse import Table, TableVersion
from nightaudit.sources.writer import TableSpec
from nightaudit.streaming.runner import (
    run_and_publish,
    run_available_now,
    get_or_create_version,
)

logger = logging.getLogger(__name__)

FIELD_KINDS = TableSpec(
    "bronze_field_kinds",
    "The kinds of values that payload fields had before bronze took them up.",
)
COMPACTED_FILES = TableSpec(
    "bronze_collected_files",
    "The small files of a landing tree, gathered into large ones.",
)

# A stream of landed files, or a factory that builds one for the target bronze version.
Feed = DataFrame | Callable[[TableVersion], DataFrame]


@dataclass(frozen=True)
class AddedField:
    """A payload field added by schema evolution. It is recorded in column metadata, and its type never changes."""

    field_name: str
    data_type: str
    added_in_run: int
    column: str

    def as_field(self) -> Field:
        """Return the ``Field`` used for parsing. String columns may be inferred from mixed types, so accept any value."""
        return Field(
            self.field_name,
            "text" if self.data_type == "string" else self.data_type,
            self.column,
        )


def ingest_files(
    feed: Feed, bronze: Table, run_id: int = 1, rebuild: bool = False
) -> None:
    """Append each file in a stream to bronze exactly once, adding the ingestion timestamp and run ID.

    Types of new fields are inferred from all files in the run, so the schema does not depend on batch boundaries.
    """
    version = get_or_create_version(bronze, rebuild)
    files_df = feed if isinstance(feed, DataFrame) else feed(version)
    version.start_empty(
        _with_ingestion_columns(parse_landed_files(files_df), run_id).schema
    )
    # Defer discovery to the first batch, when the run's file set is fixed, so no ingested file misses schema inference.
    get_run_fields = cache(lambda: _discover_fields(files_df, version, run_id))

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        added_fields = get_run_fields()
        parsed_df = parse_landed_files(
            batch_df, [field.as_field() for field in added_fields]
        )
        with cached(parsed_df):
            version.append(
                _with_ingestion_columns(
                    _with_metadata(parsed_df, added_fields), run_id
                ),
                batch,
            )

    run_and_publish(files_df, version, process_batch)


def stream_tree(root: str, bronze: TableVersion) -> DataFrame:
    """Stream the files in a directory tree, including empty ones, with paths relative to ``root``.

    Spark's file source would list the whole tree on the driver. Here, executors list it and load new files into a
    table, which is then streamed. Each path is ingested once, even if the file is later overwritten.
    """
    compacted = bronze.companion(COMPACTED_FILES)
    listing_df = list_files(bronze.spark, root)
    new_paths_df = (
        listing_df
        if compacted.is_empty()
        else listing_df.join(compacted.read(), "file_path", "left_anti")
    )
    files_df = with_bodies(
        repartition_for_tasks(materialize(new_paths_df), FILES_PER_TASK, "file_path"),
        root,
    )
    compacted.append(files_df, compacted.last_batch() + 1)
    return compacted.stream(MAX_BATCH_BYTES)


def append_parse_errors(bronze: Table, error_table: Table) -> None:
    """Append the parse errors recorded in bronze since the last call to ``error_table``."""
    source = bronze.current()
    version = error_table.version_from(source.label)
    errors_df = find_parse_errors(source.stream(MAX_BATCH_BYTES))
    version.start_empty(errors_df.schema)
    run_and_publish(errors_df, version, version.append)


def get_added_fields(schema: StructType) -> list[AddedField]:
    """Return the fields added to a bronze table by schema evolution."""
    return [
        AddedField(**column.metadata)
        for column in schema
        if "field_name" in column.metadata
    ]


def build_added_column_report(bronze: DataFrame) -> DataFrame:
    """Return one row per added bronze column, with the run that added it and its non-null and null counts."""
    added_fields = get_added_fields(bronze.schema)
    counts_df = bronze.agg(
        F.count("*").alias("_files"),
        *(F.count(field.column).alias(field.column) for field in added_fields),
    )
    entry_type = "struct<field_name: string, data_type: string, added_in_run: bigint, filled_rows: bigint>"
    entries = [
        struct(
            lit(field.field_name),
            lit(field.data_type),
            lit(field.added_in_run),
            field.column,
        ).cast(entry_type)
        for field in added_fields
    ]
    report_df = counts_df.select(
        "_files", inline(array(*entries).cast(f"array<{entry_type}>"))
    )
    return report_df.withColumn("null_rows", expr("_files - filled_rows")).drop(
        "_files"
    )


def _discover_fields(
    files_df: DataFrame, bronze: TableVersion, run_id: int
) -> list[AddedField]:
    """Profile unknown fields in all new files with a separate streaming query, then return all added fields."""
    schema = bronze.schema()
    added_fields = get_added_fields(schema)
    column_names = list(schema.names)
    known_fields = [*PAYLOAD_COLUMNS, *(field.field_name for field in added_fields)]
    type_counts = bronze.companion(FIELD_KINDS)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        type_counts.append(
            count_json_types(
                use_all_cores(batch_df, "file_path"), "body", known_fields
            ),
            batch,
        )

    run_available_now(files_df, type_counts, process_batch)
    new_fields_df = resolve_field_types(type_counts.read()).where(
        (col("filled") > 0) & ~col("field_name").isin(known_fields)
    )
    for row in sorted(
        new_fields_df.collect(), key=lambda row: (-row.filled, row.field_name)
    ):
        column_names.append(_make_unique_column_name(row.field_name, column_names))
        added_fields.append(
            AddedField(row.field_name, row.data_type, run_id, column_names[-1])
        )
        logger.info(
            "Payloads gained the %s field %r, stored as %s.",
            row.data_type,
            row.field_name,
            column_names[-1],
        )
    return added_fields


def _make_unique_column_name(field_name: str, existing_names: Iterable[str]) -> str:
    """Sanitize a field name into a unique column name. JSON keys may contain any text or differ only by case."""
    used_names = {name.lower() for name in existing_names}
    sanitized = re.sub(r"\W", "_", field_name, flags=re.ASCII)
    base_name = sanitized if sanitized[:1].isalpha() else f"field_{sanitized}"
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name.lower() not in used_names)


def _with_metadata(df: DataFrame, added_fields: Iterable[AddedField]) -> DataFrame:
    columns = {
        field.column: col(field.column).alias(field.column, metadata=asdict(field))
        for field in added_fields
    }
    return df.select(*(columns.get(name, name) for name in df.columns))


def _with_ingestion_columns(df: DataFrame, run_id: int) -> DataFrame:
    return df.withColumns(
        {"_ingested_ts": current_timestamp(), "_run_id": lit(run_id).cast("bigint")}
    )
