"""Session settings and shared folders.

``build_session`` gives a session tuned for the reports: adaptive execution with
skew-join splitting, UTC session time, and the Spark UI off.  ``shared_dir``
returns the cluster-wide folder named by ``spark.checkpoint.dir``; reliable
checkpoints and report staging go there, never to a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.ledgerline.outputRoot"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Files of a reliable checkpoint go once nothing refers to its rows any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Order keys of one segment or quarter still prune the scan of the lines
    # when the orders table is large; a filter of 64 million bits takes 8 MB.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "67108864",
    # Request streams keep one deduplication key per request; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the report defaults applied.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (roughly input bytes / 128 MB); locally a value near the core count
    keeps tasks from being too small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    share_store_settings(spark)
    return spark


def share_store_settings(spark: SparkSession) -> None:
    """Let Python code on the driver and on workers reach the session's object store."""
    from ledgerline.sinks.storage import STORE_SETTINGS

    stored = spark.sparkContext._jsc.hadoopConfiguration()
    for setting, variable in STORE_SETTINGS.items():
        value = stored.get(setting)
        if value:
            os.environ[variable] = value
            spark.sparkContext.environment[variable] = value


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make this package importable by Python workers, once per application.

    Executor-side writers and readers (workbooks, documents, part assembly)
    run in Python workers.  When the package is installed on every node this
    is redundant but harmless; otherwise the package is zipped in memory,
    written into the shared folder and added with ``addPyFile``, which reads
    local paths and cluster file systems alike.
    """
    import io
    import zipfile

    from ledgerline.sinks import storage

    share_store_settings(spark)
    sc = spark.sparkContext
    flag = f"spark.ledgerline.shipped.{sc.applicationId}"
    if spark.conf.get(flag, "false") == "true":
        return
    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(package_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    archive = storage.join(shared_dir(spark), "python", f"ledgerline-{uuid.uuid4().hex}.zip")
    storage.write_chunks(archive, [buffer.getvalue()])
    sc.addPyFile(archive)
    spark.conf.set(flag, "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode a fresh temporary folder is taken; on a cluster
    an unset value is an error, since executors cannot share a local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return _plain_local(current)
    if configured:
        sc.setCheckpointDir(configured)
        return _plain_local(sc.getCheckpointDir() or configured)
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerline-checkpoint-")
        sc.setCheckpointDir(folder)
        return _plain_local(sc.getCheckpointDir() or folder)
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def _plain_local(uri: str) -> str:
    """``file:`` URIs as plain paths; other schemes unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def output_root(spark: SparkSession) -> str:
    """Root under which report artifacts are published.

    ``spark.ledgerline.outputRoot`` when set, else a folder inside the shared
    checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    return f"{shared_dir(spark).rstrip('/')}/artifacts"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run's staging."""
    return f"{shared_dir(spark).rstrip('/')}/scratch/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as a reliable checkpoint in the shared folder, lineage cut.

    An eager checkpoint runs one job to count the rows and another to write
    them; persisting first lets the second job read the first one's blocks
    instead of recomputing the plan.  The blocks are released once the
    checkpoint files exist.
    """
    shared_dir(df.sparkSession)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return persisted.checkpoint(eager=True)
    finally:
        persisted.unpersist()
