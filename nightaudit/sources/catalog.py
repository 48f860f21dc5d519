"""Register Parquet directories as external tables in the session catalog for SQL access."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

DEFINITION_PROPERTY = "nightaudit.definition"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    description: str,
    properties: Mapping[str, str],
) -> None:
    """Create or update an external table over a directory or glob pattern.

    If only the location changes, the update is atomic for readers. An existing managed table is never replaced,
    because dropping it would delete its files.
    """
    definition_hash = hashlib.sha256(
        repr((schema.simpleString(), description, dict(properties))).encode()
    ).hexdigest()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table. Drop it or choose another namespace."
            )
        [existing] = spark.sql(
            f"SHOW TBLPROPERTIES {name} ({_quote_literal(DEFINITION_PROPERTY)})"
        ).collect()
        if existing.value == definition_hash:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    table_props = {**properties, DEFINITION_PROPERTY: definition_hash}
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
        f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(description)} "
        f"TBLPROPERTIES ({', '.join(f'{_quote_literal(key)} = {_quote_literal(value)}' for key, value in table_props.items())})"
    )


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier, joining multiple parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
