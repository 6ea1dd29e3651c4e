"""Readers for the canonical Parquet tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchcredit import schemas

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_canonical(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """The schema's columns in order with its types. A column that the table lacks is NULL, with a warning."""
    df = read_table(spark, data_dir, name)
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        log.warning("%s: missing expected columns %s; continuing with NULLs", name, missing)
    return df.select(*[(F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracker's event log as delivered, in the canonical ten columns."""
    return _read_canonical(spark, data_dir, "web_events", schemas.RAW_WEB_EVENTS)


def ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical ad spend lines as delivered (no key, repeats kept)."""
    return _read_canonical(spark, data_dir, "ad_spend", schemas.AD_SPEND)
