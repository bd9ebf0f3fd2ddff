"""Session settings the operators rely on, and the shared checkpoint folder.

``tuned(spark)`` applies runtime SQL settings that every job here wants:
adaptive execution (runtime broadcast of small sides, partition coalescing,
skew-join splitting), UTC session time, and the RocksDB state store that
``transformWithStateInPandas`` requires. They are session-level runtime
settings, so they can be applied to a live session.

``checkpoint_root(spark)`` returns the folder named by ``spark.checkpoint.dir``.
On a cluster that folder is shared storage; jobs write lineage cuts, stream
checkpoints and job outputs below it, never to a machine-local path.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}


def tuned(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to ``spark`` and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    On a cluster the setting is required: a job must not fall back to a
    machine-local folder. A local-mode session without it (a laptop, a test)
    gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Serialise this library's functions and classes by value in Python tasks.

    Operators that run Python on executors (``mapInPandas``, Pandas UDFs,
    stateful processors) then work on executors that do not have the package
    installed.
    """
    from pyspark import cloudpickle

    import tidemark

    cloudpickle.register_pickle_by_value(tidemark)


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this library to the workers of a cluster, once per application.

    Unlike ``ship_python_code``, the code is imported there, so what a module
    keeps in memory (an open vocabulary, say) lasts from task to task.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local" or sc.applicationId in _shared_with:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='tidemark-package-')}/tidemark", "zip", os.path.dirname(package), os.path.basename(package)
    )
    sc.addPyFile(archive)
    _shared_with.add(sc.applicationId)
