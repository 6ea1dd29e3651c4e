"""Table sinks and lineage cuts that survive executor loss.

Full-refresh tables are published as versions: each write goes to a fresh
``version=<id>`` folder under the table's location and is marked complete only
after every file is in place. Readers take the newest complete version, so a
refresh replaces the visible rows atomically, a write that stops part way is never
seen, and nothing a previous run wrote is deleted by this library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_VERSION_PREFIX = "version="
_COMPLETE = "_COMPLETE"


def filesystem(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return fs.exists(hpath)


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = filesystem(spark, path)
    fs.create(hpath, False).close()


def new_version_id() -> str:
    """Sortable, unique id: UTC time to the millisecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")[:17]
    return f"{now}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    _touch(spark, os.path.join(folder, _COMPLETE))


def latest_complete(spark: SparkSession, location: str, prefix: str = _VERSION_PREFIX, below: str | None = None) -> str | None:
    """Newest ``<prefix><id>`` folder under ``location`` that carries the completion marker, if need be with an id before ``below``."""
    if not _exists(spark, location):
        return None
    fs, hpath = filesystem(spark, location)
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(prefix) and (below is None or name < prefix + below) and _exists(spark, os.path.join(location, name, _COMPLETE)):
            return os.path.join(location, name)
    return None


def counting(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df``, and an observation whose ``get["rows"]`` is its row count once it has been written.

    Put it after the last shuffle before the write: rows of earlier stages can be seen twice.
    """
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", **options) -> tuple[str, int]:
    """Full-refresh sink: publish ``df`` as the new current version of ``target``.

    Returns the version folder and its row count, which is taken while writing.
    """
    spark = df.sparkSession
    folder = os.path.join(target, _VERSION_PREFIX + new_version_id())
    counted, seen = counting(df)
    counted.write.mode("errorifexists").format(fmt).options(**options).save(folder)
    rows = seen.get["rows"]
    mark_complete(spark, folder)
    log.info("published %s with %d rows", folder, rows)
    return folder, rows


def read_current(spark: SparkSession, target: str, fmt: str = "parquet", **options) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``."""
    folder = latest_complete(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no complete version under {target}")
    return spark.read.format(fmt).options(**options).load(folder)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder (fails if it exists); quotes inside fields are doubled.

    Surrounding white space is kept: Spark's writer trims it by default, which would
    silently merge values such as 'promo ' and 'promo'.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


#: CSV with a header in which every text comes back unchanged, line breaks and quotes included.
_EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: No field holds this text, so that only fields without quotes are read as NULL and "" stays an empty text.
_NO_VALUE = "\x00no value\x00"


def replace_csv(tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write the tables as CSV folders ``target/<name>``, in place of what ``target`` holds; returns them as read back.

    All are written beside ``target`` first and then moved there together, so a run that stops
    while writing leaves the earlier files as they were. These are kept under
    ``_<target>-before-<id>`` next to it. A run that stops between the two moves leaves them
    there, and the next call moves them back before it does anything else.
    """
    spark = next(iter(tables.values())).sparkSession
    fs, place = filesystem(spark, target)
    target = target.rstrip("/")
    beside = lambda what: os.path.join(os.path.dirname(target), f"_{os.path.basename(target)}-{what}-")

    def move(source: str, to: str) -> None:
        paths = [filesystem(spark, p)[1] for p in (source, to)]
        if not fs.rename(*paths):
            raise OSError(f"cannot move {source} to {to}")

    if not fs.exists(place):
        earlier = fs.globStatus(filesystem(spark, beside("before") + "*")[1])
        if found := sorted(s.getPath().toString() for s in earlier or ()):
            move(found[-1], target)
    version = new_version_id()
    for name, df in tables.items():
        # As text, times keep their microseconds.
        text = df.select(*(F.col(c).cast("string") for c in df.columns))
        text.write.options(**_EXACT_CSV).csv(os.path.join(beside("new") + version, name))
    if fs.exists(place):
        move(target, beside("before") + version)
    move(beside("new") + version, target)
    return {name: _read_exact_csv(spark, os.path.join(target, name), df) for name, df in tables.items()}


def _read_exact_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    text = ", ".join(f"`{c}` string" for c in like.columns)
    rows = spark.read.schema(text).options(**_EXACT_CSV, multiLine=True, nullValue=_NO_VALUE).csv(path)
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in like.schema.fields))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is used;
    on a cluster the setting is required, because a machine-local folder would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="touchcredit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and truncate its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's intermediate tables inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "touchcredit-" + new_version_id(), name)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def target_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of a published result, the same in every session.

    It lies in the folder that the setting ``spark.touchcredit.output.dir`` names, or else in
    the checkpoint folder, apart for each input folder. So a later run replaces or resumes
    what an earlier one left, and other sessions can find it.
    """
    conf = spark.sparkContext.getConf()
    named = (spark.conf.get(key, None) or conf.get(key) for key in ("spark.touchcredit.output.dir", "spark.checkpoint.dir"))
    root = next(filter(None, named), None) or checkpoint_dir(spark)
    return os.path.join(root, "touchcredit", name, hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:16])
