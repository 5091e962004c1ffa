"""Session settings and shared locations.

Every job runs in a UTC session: log timestamps are UTC instants and dates are
UTC calendar dates. Locations come from the session, so a cluster points them
at shared storage:

- stored tables go under ``payscope.output.dir`` when set, else under the
  session's SQL warehouse folder (``spark.sql.warehouse.dir``);
- streaming checkpoints, streaming state and lineage cuts go under
  ``spark.checkpoint.dir``, the cluster's shared checkpoint folder.

Nothing here picks a machine-local folder on its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "payscope.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

UTC = _dt.timezone.utc

# Default evaluation instant for jobs that take a clock value.
# A fixed instant keeps reruns identical; callers pass their own.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=UTC)
DEFAULT_LOADED_AT = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=UTC)


def session_defaults() -> dict[str, str]:
    """Settings every payscope session should carry."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def scale_settings(input_bytes: int, total_cores: int,
                   partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings that keep tasks at about ``partition_bytes`` for an input of ``input_bytes``.

    Shuffles start with enough partitions for every core to take several and
    for none to exceed the target size; adaptive execution then merges small
    ones and splits skewed ones. Scans read splits of the same target size.
    For 100 TiB on 8,000 cores this gives about 410,000 initial shuffle partitions,
    merged at run time towards 256 MB each.
    """
    by_size = -(-input_bytes // partition_bytes)
    shuffle = max(3 * total_cores, by_size)
    mb = partition_bytes // (1024 * 1024)
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": f"{mb}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str = "local[*]", app_name: str = "payscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the payscope defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**session_defaults(), **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in session_defaults().items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def _strip(value: str) -> str:
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs store their tables."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return _strip(value)
    return _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/payscope"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (or set on its context)."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs that keep "
            "streaming state or cut lineage.")
    return _strip(value)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Keep the session's checkpoint folder; only a session without one gets a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get(CHECKPOINT_DIR_KEY, None)
                                 or tempfile.mkdtemp(prefix="payscope-"))


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a stored table."""
    return f"{output_root(spark)}/{name}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's state."""
    stamp = _dt.datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"
