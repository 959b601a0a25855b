"""Spark catalog views that expose the current version of each target table to other tools."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerlift.functions.names import quoted
from ledgerlift.settings import VERSION_COLUMN


def namespace_name(prefix: str, tenant: str) -> str:
    """Return ``<prefix>_<tenant>``. Catalogs are case-insensitive, so only lowercase names are used as is."""
    return f"{prefix}_{_safe_identifier(tenant, '[a-z0-9_]+').lower()}"


def publish_view(
    spark: SparkSession,
    namespace: str,
    table: str,
    schema: StructType,
    folder: str,
    paths: Sequence[str],
) -> None:
    """Atomically create or replace the view ``<namespace>.<table>`` over ``paths`` in ``folder``."""
    fields = [field for field in schema if field.name != VERSION_COLUMN]
    if paths:
        path_glob = quoted(f"{folder}/{{{','.join(paths)}}}")
        query = f"SELECT {', '.join(quoted(field.name) for field in fields)} FROM parquet.{path_glob}"
    else:
        typed_nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in fields
        )
        query = f"SELECT {', '.join(typed_nulls)} WHERE false"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}")
    view_name = (
        f"{quoted(namespace)}.{quoted(_safe_identifier(table, '[A-Za-z0-9_]+'))}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def _safe_identifier(name: str, pattern: str) -> str:
    """Return ``name`` if it matches ``pattern``; otherwise sanitize it and append a hash to avoid collisions."""
    if re.fullmatch(pattern, name):
        return name
    return f"{re.sub('[^A-Za-z0-9]+', '_', name)}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
