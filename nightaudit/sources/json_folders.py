"""Read and write JSON records in Hive-style ``key=value`` partition directories."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nightaudit.functions.json_text import END_SENTINEL, is_json_object
from nightaudit.operators.json_fields import infer_fields
from nightaudit.sources.storage import Storage

SCALAR_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}


def write_json_folders(
    df: DataFrame, root: str, partition_cols: Sequence[str], overwrite: bool = True
) -> None:
    """Write partitioned JSON Lines, including null fields. Overwriting replaces only the partitions written to.

    The rebalance hint avoids small files while still splitting large partitions across tasks.
    """
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.json(
        root, mode="overwrite" if overwrite else "append", ignoreNullFields=False
    )


def archive_json_objects(
    df: DataFrame, column: str, root: str, partition_cols: Sequence[str]
) -> None:
    """Append each valid JSON object in ``column`` to the archive as a single line, otherwise unchanged.

    Valid JSON has line breaks only between tokens, so they can safely be replaced with spaces. Spark's text writer
    produces ``.txt`` files, so they are written to a staging directory and then moved into place as ``.json``.
    """
    storage = Storage(df.sparkSession, root)
    staging_dir = f"{root}/_staging-{uuid.uuid4().hex}"
    lines = df.where(is_json_object(column)).select(
        regexp_replace(column, "[\r\n]", " "), *partition_cols
    )
    lines.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).text(
        staging_dir, compression="none"
    )
    for relative_path in storage.find(
        staging_dir, "*/" * len(partition_cols) + "part-*.txt"
    ):
        storage.make_folder(dirname(f"{root}/{relative_path}"))
        storage.rename(
            f"{staging_dir}/{relative_path}",
            f"{root}/{relative_path.removesuffix('.txt')}.json",
        )


def read_json_tree(
    spark: SparkSession, root: str, as_text: Sequence[str] = ()
) -> DataFrame:
    """Recursively read the JSON Lines files under ``root``, inferring the schema of their top-level fields.

    Partition discovery is disabled. Arrays, objects and mixed-type fields are read as strings, as are the ``as_text``
    fields, which are always in the schema. If an object has duplicate keys, the last value is used. Spark allows only
    one column for names that differ only in case: a name in ``as_text`` takes precedence, then the first in sort order.
    """
    inferred = infer_fields(
        spark.read.text(root, recursiveFileLookup=True), "value"
    ).select("field_name", "data_type")
    fields: dict[str, StructField] = {}
    for name, data_type in (
        *((name, "string") for name in as_text),
        *sorted(inferred.collect()),
    ):
        fields.setdefault(
            name.lower(), StructField(name, SCALAR_TYPES.get(data_type, StringType()))
        )
    reader = spark.read.schema(StructType(list(fields.values())))
    return reader.json(
        root, recursiveFileLookup=True, columnNameOfCorruptRecord=END_SENTINEL
    )
