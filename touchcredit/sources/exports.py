"""Raw marketing exports: every field is text, and CSV null tokens become NULL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.text import null_tokens_to_null
from touchcredit.sources.sinks import filesystem

log = logging.getLogger(__name__)


def _is_csv(spark: SparkSession, path: str) -> bool:
    if path.endswith(".csv"):
        return True
    fs, folder = filesystem(spark, path)
    return bool(fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "*.csv")))


def _load(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    fmt = fmt or ("csv" if _is_csv(spark, path) else "parquet")
    if fmt == "parquet":
        return spark.read.parquet(path)
    # Headered CSV, every field as text; doubled quotes escape a quote.
    return (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
            .option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_export(spark: SparkSession, path: str, columns, required, name: str = "export",
                fmt: str | None = None) -> DataFrame:
    """Scan an export with every column as text and NA tokens turned into NULL.

    ``fmt`` is 'csv' or 'parquet'; by default a path ending in .csv, or a folder of
    .csv files, is CSV and anything else Parquet. Fails when ``path`` does not exist
    (the reader raises). Missing required
    columns only produce a warning and are added as NULL so later steps can run.
    Reading is lazy; the job that writes the rows reports how many there were.
    """
    raw = _load(spark, path, fmt)
    present = list(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        log.warning("%s: missing expected columns %s; continuing with NULLs", name, missing)
    ordered = list(columns) + [c for c in present if c not in columns]
    return raw.select(*[
        null_tokens_to_null(F.col(c).cast("string")).alias(c) if c in present
        else F.lit(None).cast("string").alias(c)
        for c in ordered
    ])


def read_event_export(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, schemas.EVENT_EXPORT_COLUMNS,
                       schemas.EVENT_EXPORT_REQUIRED, "event_export")


def read_spend_export(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, schemas.SPEND_EXPORT_COLUMNS,
                       schemas.SPEND_EXPORT_REQUIRED, "spend_export")


def type_events(df: DataFrame) -> DataFrame:
    """Canonical events read as text (for example from CSV) typed to the raw table's schema.

    A timestamp that does not parse becomes NULL and its row is kept; revenue must be
    a number when present (a strict cast fails the load, as a typed table would).
    """
    cols = []
    for field in schemas.RAW_WEB_EVENTS.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None).cast("string")
        if field.name == "event_ts":
            cols.append(src.try_cast("timestamp_ntz").alias(field.name))
        else:
            cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def type_spend(df: DataFrame) -> DataFrame:
    """Canonical spend read as text typed to the spend schema; a bad date becomes NULL, the row stays."""
    cols = []
    for field in schemas.AD_SPEND.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None).cast("string")
        if field.name == "date":
            cols.append(src.try_cast("date").alias(field.name))
        else:
            cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_canonical_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A canonical events or spend CSV (as written by ``write_csv``), typed."""
    columns = schemas.EVENT_COLUMNS if kind == "events" else tuple(f.name for f in schemas.AD_SPEND.fields)
    text = read_export(spark, path, columns, columns, f"canonical_{kind}")
    return type_events(text) if kind == "events" else type_spend(text)
