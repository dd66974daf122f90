"""Stream sources, run folders and wall-clock instants shared by the streaming jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorcount import schemas
from doorcount.session import checkpoint_dir


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None, layout: str = "auto") -> DataFrame:
    """Stream the landed files of table ``name`` from ``folder``.

    ``layout`` is ``"landing"`` when files land under ``folder/NAME/``,
    ``"flat"`` when the table is ``folder/NAME.parquet``, a single file or a
    folder of part files, and ``"auto"`` picks ``landing`` when that directory
    exists on a local file system.  New files are read in later micro-batches.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landing = os.path.join(folder, name)
    if layout == "auto":
        layout = "landing" if os.path.isdir(landing) else "flat"
    if layout == "landing":
        return reader.parquet(landing)
    # A stream can't start from the path of a single file, but a pattern may match one.
    return reader.parquet(os.path.join(folder, f"{name}[.]parquet"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's sinks and checkpoints.

    It lives under the session's shared checkpoint folder
    (``spark.checkpoint.dir``); only a session that names none gets a local
    temporary folder, as in tests.
    """
    fallback = None
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        fallback = tempfile.mkdtemp(prefix="doorcount-")
    root = checkpoint_dir(spark, fallback)
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def utc_instant(ts: Column | str) -> Column:
    """The wall-clock value of a TIMESTAMP_NTZ read as UTC, as a TIMESTAMP (whole seconds).

    Watermarks need TIMESTAMP columns; reading the wall clock as UTC keeps
    the result independent of the session time zone and of daylight saving.
    It only drives state expiry; row-level time tests compare the original
    TIMESTAMP_NTZ values exactly.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.second(t), F.lit("UTC"))


def drain(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish and surface their errors."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
