"""Versioned Parquet tables that follow the write-audit-publish pattern.

Overwriting a Parquet directory in place loses the table if the job fails. Instead, each rebuild gets a new version
directory, each write gets a new batch directory inside it, and the catalog is updated once the result is complete::

    <root>/<table>/v<n>/_published                  readers use the highest version that has this marker
                       /_checkpoint/                streaming checkpoint for this version, if any
                       /batch-<n>/_dropped=false/   valid rows
                       /batch-<n>/_dropped=true/    rows quarantined by data quality rules
                       /batch-<n>/batch.json        schema and data quality metrics

Each batch is written to a staging directory and committed with a single rename, which makes replays idempotent. A table
supports one writer at a time. Nothing is ever deleted, so readers can keep using the version they started with.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from nightaudit.functions.dates import is_in_epoch_days, get_week_starts
from nightaudit.operators.layout import cached
from nightaudit.session import get_shared_dir
from nightaudit.sources import catalog
from nightaudit.sources.inputs import get_batch_limit_options
from nightaudit.sources.storage import Storage
from nightaudit.sources.writer import (
    DROPPED,
    KEPT,
    WEEK_COLUMN,
    WriteAudit,
    TableSpec,
    write_audited,
)

logger = logging.getLogger(__name__)

Days = Collection[int | None]

QUALITY_LOG_SCHEMA = "batch bigint, rules array<struct<rule_name: string, rule_action: string, passed: bigint, failed: bigint>>"


class Warehouse:
    """A directory of tables that are also registered under a namespace in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, namespace: str) -> None:
        self.spark, self.namespace = spark, namespace
        self.storage = Storage(spark, root)
        self.root = self.storage.root
        # Dropping a namespace deletes its location, so keep that location separate from the table data.
        catalog.create_namespace(spark, namespace, f"{self.root}/_namespace")

    @classmethod
    def shared(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Open a warehouse in the cluster's shared directory, or create an empty one if no namespace is given."""
        namespace = namespace or f"nightaudit_{uuid.uuid4().hex}"
        return cls(spark, f"{get_shared_dir(spark)}/nightaudit/{namespace}", namespace)

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table described by ``spec``. The table need not exist yet."""
        return Table(self, spec)


class Table:
    """A versioned warehouse table."""

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, key_source: DataFrame | None = None
    ) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.spark = warehouse.spark
        self.storage = warehouse.storage
        self.folder = f"{warehouse.root}/{spec.name}"
        self.catalog_name = catalog.quote_identifier(warehouse.namespace, spec.name)
        self.key_source = key_source

    def keyed_like(self, key_source: DataFrame | None) -> Table:
        """Return a handle that can sample range boundaries from stored rows with similar keys. See ``write_audited``."""
        return Table(self.warehouse, self.spec, key_source)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._numbers("v*/_published"))

    def current(self) -> TableVersion:
        """Return the latest published version."""
        published_versions = self._numbers("v*/_published")
        if not published_versions:
            raise LookupError(
                f"The table {self.spec.name} has not been built in {self.folder}."
            )
        return TableVersion(self, max(published_versions))

    def next_version(self) -> TableVersion:
        """Return the next unused version, skipping any left behind by interrupted runs."""
        return TableVersion(self, max(self._numbers("v*"), default=0) + 1)

    def version_from(self, origin: str) -> TableVersion:
        """Return the latest version if it has the same origin; otherwise create a new version.

        ``origin`` identifies the upstream data, such as another table's ``TableVersion.label``.
        """
        marker = f"_from_{origin}"
        new_version = self.next_version()
        latest_version = TableVersion(self, new_version.number - 1)
        if self.storage.exists(f"{latest_version.folder}/{marker}"):
            return latest_version
        self.storage.write_text(f"{new_version.folder}/{marker}", "")
        return new_version

    def read(self) -> DataFrame:
        """Read a snapshot of the published table. Later refreshes do not affect the returned DataFrame."""
        return self.current().read()

    def replace(self, rows: DataFrame, origin: str | None = None) -> DataFrame:
        """Replace the data and schema, and return the stored rows. Any failure leaves the previous version intact.

        The write is skipped if the table was last built from the given ``origin``, as it is already up to date.
        """
        version = self.version_from(origin) if origin else self.next_version()
        version.append(rows, batch=0)
        version.publish()
        return version.read()

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded versions, for the storage retention policy to expire."""
        current_number = self.current().number
        return [
            TableVersion(self, number).folder
            for number in self._numbers("v*")
            if number < current_number
        ]

    def _numbers(self, pattern: str) -> list[int]:
        return [
            int(path.split("/")[0][1:])
            for path in self.storage.find(self.folder, pattern)
        ]


class TableVersion:
    """A table version made up of numbered batches, each committed atomically and at most once."""

    def __init__(self, table: Table, number: int) -> None:
        self.table, self.number = table, number
        self.spec = table.spec
        self.spark = table.spark
        self.storage = table.storage
        self.folder = f"{table.folder}/v{number:06d}"
        self.checkpoint = f"{self.folder}/_checkpoint"
        self.label = f"{table.spec.name}.v{number}"

    def companion(self, spec: TableSpec) -> TableVersion:
        """Return the same-numbered version of an auxiliary table, so that both are resumed and rebuilt together."""
        return TableVersion(self.table.warehouse.table(spec), self.number)

    def keyed_like(self, key_source: DataFrame | None) -> TableVersion:
        """Return a handle to this version that can sample range boundaries from stored rows with similar keys."""
        return TableVersion(self.table.keyed_like(key_source), self.number)

    def origin(self) -> str | None:
        """Return the identifier of this version's upstream data, if one was recorded."""
        return next(
            (
                marker.removeprefix("_from_")
                for marker in self.storage.find(self.folder, "_from_*")
            ),
            None,
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return self.storage.exists(self._batch_folder(batch))

    def last_batch(self) -> int:
        """Return the latest batch number, or -1 if there are no batches."""
        return max(
            map(_parse_batch_number, self.storage.find(self.folder, "batch-*")),
            default=-1,
        )

    def is_empty(self) -> bool:
        """Return whether no rows have been written yet."""
        return not self._folders(KEPT, DROPPED)

    def schema(self) -> StructType:
        """Return the schema of the latest batch. Columns missing from earlier batches are read as null."""
        metadata_json = self.storage.read_text(
            f"{self._batch_folder(self.last_batch())}/batch.json"
        )
        return StructType.fromJson(json.loads(metadata_json)["schema"])

    def read(
        self, batches: Collection[int] | None = None, days: Days | None = None
    ) -> DataFrame:
        """Read the rows that passed the drop rules, optionally filtered by batch or day."""
        data_dirs = [
            path
            for path in self._folders(KEPT)
            if batches is None or _parse_batch_number(path) in batches
        ]
        return self._scan(data_dirs, self.schema(), days)

    def read_with_dropped(self, days: Days | None = None) -> DataFrame:
        """Read both valid and quarantined rows, optionally filtered by day."""
        return self._scan(self._folders(KEPT, DROPPED), self.schema(), days)

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows with all their columns plus a ``failed_rules`` array."""
        quarantined_df = self._scan(
            self._folders(DROPPED),
            self.schema().add("_failed_rules", ArrayType(StringType())),
        )
        return quarantined_df.withColumnRenamed("_failed_rules", "failed_rules")

    def quality_log(self) -> DataFrame:
        """Return the passed and failed row counts per batch and rule."""
        metadata_paths = [
            f"{self.folder}/{path}"
            for path in self.storage.find(self.folder, "batch-*/batch.json")
        ]
        return (
            self.spark.read.schema(QUALITY_LOG_SCHEMA)
            .json(metadata_paths)
            .selectExpr("batch", "inline(rules)")
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the valid rows of an append-only table. By default, all new rows form a single micro-batch."""
        reader = self.spark.readStream.schema(self.schema()).options(
            **get_batch_limit_options(batch_bytes)
        )
        return reader.parquet(f"{self.folder}/{self._kept_pattern()}")

    def start_empty(self, schema: StructType) -> None:
        """Commit an empty batch 0 if it does not exist yet, without running a Spark job."""
        if not self.has_batch(0):
            self._commit(self._staging_folder(), 0, schema, WriteAudit(0, {}))

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append rows as the given batch, unless that batch is already committed."""
        if not self.has_batch(batch):
            self._write(rows, batch)

    def merge(
        self,
        updates_df: DataFrame,
        batch: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the affected period partitions, applying ``merge_fn`` to their existing rows plus the updates."""
        if self.has_batch(batch):
            return
        with cached(updates_df):
            partitions_df = updates_df.selectExpr(
                f"concat('_period=', {self.spec.period_by})"
            ).distinct()
            partitions = {partition for (partition,) in partitions_df.collect()}
            data_dirs = [
                path
                for path in self._folders(KEPT, DROPPED)
                if basename(path) in partitions
            ]
            existing_df = self._scan(data_dirs, self.schema())
            self._write(
                merge_fn(existing_df.unionByName(updates_df, allowMissingColumns=True)),
                batch,
                partitions,
            )

    def publish(self) -> None:
        """Register this version under the table's catalog name and mark it as published for readers."""
        location = f"{self.folder}/{self._catalog_pattern()}"
        spec = self.spec
        name = self.table.catalog_name
        marker = f"{self.folder}/_published"
        catalog.register_table(
            self.spark, name, self.schema(), location, spec.description, spec.properties
        )
        if not self.storage.exists(marker):
            self.storage.write_text(marker, "")

    def _write(
        self, rows: DataFrame, batch: int, partitions: Iterable[str] = ()
    ) -> None:
        staging_dir = self._staging_folder()
        audit = write_audited(rows, self.spec, staging_dir, self.table.key_source)
        for partition in partitions:
            # Create directories even for empty partitions, or readers would still see their data from earlier batches.
            self.storage.make_folder(f"{staging_dir}/{KEPT}/{partition}")
            self.storage.make_folder(f"{staging_dir}/{DROPPED}/{partition}")
        self._commit(staging_dir, batch, rows.schema, audit)
        violations = {
            rule.name: failed for rule, failed in audit.violations.items() if failed
        }
        logger.info(
            "%s, batch %d: %d rows, violations: %s",
            self.spec.name,
            batch,
            audit.rows,
            violations or "none",
        )

    def _commit(
        self, staging_dir: str, batch: int, schema: StructType, audit: WriteAudit
    ) -> None:
        rule_results = [
            {
                "rule_name": rule.name,
                "rule_action": rule.action,
                "passed": audit.rows - failed,
                "failed": failed,
            }
            for rule, failed in audit.violations.items()
        ]
        metadata = {"batch": batch, "rules": rule_results, "schema": schema.jsonValue()}
        self.storage.write_text(f"{staging_dir}/batch.json", json.dumps(metadata))
        self.storage.rename(staging_dir, self._batch_folder(batch))

    def _folders(self, *status_dirs: str) -> list[str]:
        """List the data directories of all batches or, if partitioned by period, the latest ones for each partition."""
        batch_pattern = f"batch-*/{{{','.join(status_dirs)}}}"
        if not self.spec.period_by:
            return self.storage.find(self.folder, batch_pattern)
        dirs_oldest_first = self.storage.find(self.folder, f"{batch_pattern}/_period=*")
        return list(
            {path.partition("/")[2]: path for path in dirs_oldest_first}.values()
        )

    def _catalog_pattern(self) -> str:
        data_dirs = (
            self._folders(KEPT)
            if self.spec.period_by
            else self.storage.find(self.folder, self._kept_pattern())
        )
        if not data_dirs:
            self.storage.make_folder(f"{self.folder}/no-rows")
            return "no-rows"
        if len(data_dirs) == 1:
            return data_dirs[0]
        return (
            f"{{{','.join(data_dirs)}}}"
            if self.spec.period_by
            else self._kept_pattern()
        )

    def _kept_pattern(self) -> str:
        return (
            f"batch-*/{KEPT}/{WEEK_COLUMN}=*"
            if self.spec.weeks_of
            else f"batch-*/{KEPT}"
        )

    def _scan(
        self, data_dirs: Sequence[str], schema: StructType, days: Days | None = None
    ) -> DataFrame:
        paths = [f"{self.folder}/{data_dir}" for data_dir in data_dirs]
        if not self.spec.weeks_of:
            return self.spark.read.schema(schema).parquet(*paths)
        # This option lets partition discovery treat each batch as the base path of its own week partitions.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        df = reader.schema(
            StructType([*schema, StructField(WEEK_COLUMN, DateType())])
        ).parquet(*paths)
        if days is not None:
            df = df.where(
                is_in_epoch_days(WEEK_COLUMN, get_week_starts(days))
                & is_in_epoch_days(self.spec.weeks_of, days)
            )
        return df.drop(WEEK_COLUMN)

    def _batch_folder(self, batch: int) -> str:
        return f"{self.folder}/batch-{batch:09d}"

    def _staging_folder(self) -> str:
        return f"{self.folder}/staging-{uuid.uuid4().hex}"


def _parse_batch_number(relative_path: str) -> int:
    return int(relative_path.split("/")[0].removeprefix("batch-"))
