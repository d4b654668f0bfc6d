"""Session settings the jobs rely on, and table access.

All times are reported in UTC, and legacy GBK text needs Java's charset table
with replacement of bad bytes instead of an error. These are runtime SQL
settings, so a job sets them on the session it is handed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A column named twice in one change image keeps its later value.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs (UTC, GBK decoding, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_FALLBACK_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged sink files, progress tables and lineage cuts
    live below it, so every executor sees them. A session without the setting
    (a test or a laptop) gets one fresh folder under the system temp directory
    for the life of its SparkContext.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    sc = spark.sparkContext
    if not root:
        root = _FALLBACK_ROOTS.get(id(sc))
        if root is None:
            import tempfile

            root = tempfile.mkdtemp(prefix="sluice-ckpt-")
            _FALLBACK_ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable by executors (``addPyFile`` of a zip).

    Functions run on executors (Arrow and pandas UDFs) are sent by reference
    to their module, so the module must be importable there. A deployment
    usually passes the package with ``--py-files``; when it is not already
    importable this zips the package once per SparkContext and adds it.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir)
    sc = spark.sparkContext
    key = (id(sc), package_dir)
    if key in _SHIPPED:
        return
    import tempfile

    parent = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    handle, archive = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
