"""Session-level settings shared by the jobs.

Anything the library writes goes below a folder the caller names, or below
the shared folder the cluster names in ``spark.checkpoint.dir``; only a
``local`` master, which runs on one machine, falls back to a temporary
folder when none is named.
"""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import SparkSession

#: The as-of date used when a caller gives none.  Every time-dependent
#: measure takes an explicit as-of date instead of reading the wall clock.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)

_WAREHOUSE_KEY = "spark.caregrid.warehouse"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all calendar logic assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a machine-local fallback would break as
    soon as an executor on another host tried to read it.  A ``local``
    master runs on one machine, so there an unset folder is replaced by a
    fresh temporary one for the life of the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caregrid-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; caregrid needs a shared folder "
            "for cleaned tables, stream state and lineage cuts"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for cleaned tables, exports and stream outputs.

    ``spark.caregrid.warehouse`` wins when set; otherwise a ``caregrid``
    folder inside the shared checkpoint folder.
    """
    path = spark.conf.get(_WAREHOUSE_KEY, None)
    if path:
        return path.rstrip("/")
    return shared_dir(spark) + "/caregrid"


def to_date(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ISO string as an as-of date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
