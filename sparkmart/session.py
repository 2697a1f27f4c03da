"""Session helpers: building a session, the shared work folder and run timestamps."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def build_session(master: str | None = None, app_name: str = "sparkmart", **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time; the session zone is UTC so that text renderings of instants are stable.
    Extra settings are passed as keyword arguments with dots replaced by ``__``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    for key, value in conf.items():
        defaults[key.replace("__", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse location, which a cluster points at shared storage."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch output of one session.

    The cluster names it in ``spark.checkpoint.dir``; where that is unset the
    warehouse location is used, never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark) + "/_work"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def resolve_at(at: dt.datetime | None = None) -> dt.datetime:
    """The load time of a run: ``at`` if given (naive values are read as UTC), else now."""
    if at is None:
        return dt.datetime.now(UTC)
    if at.tzinfo is None:
        return at.replace(tzinfo=UTC)
    return at.astimezone(UTC)


def at_text(at: dt.datetime) -> str:
    """A load time as UTC text to the second, the form of the ``extracted_at`` stamp."""
    return resolve_at(at).strftime("%Y-%m-%d %H:%M:%S")
