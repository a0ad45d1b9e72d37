"""Session helpers: the shared work folder and landing of intermediate tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parent


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables are landed there so that a lost executor costs a
    re-read of a written table rather than a recomputation of a long lineage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return d.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one landed table."""
    return f"{work_dir(spark)}/riskflow/{name}-{uuid.uuid4().hex}"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage at a branch point: every later job reads the
    written files instead of recomputing (or refetching) the input.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as soon as it ends.

    For steps that write table after table: otherwise the files stay until the
    driver happens to collect garbage.  A query run again shuffles again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _code_version() -> str:
    h = hashlib.sha256()
    for p in sorted(_PACKAGE_DIR.rglob("*.py")):
        h.update(p.relative_to(_PACKAGE_DIR).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:16]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str], *params: str) -> str:
    """Identity of a set of input files (names, sizes, modification times),
    the engine's code and any parameters, used to reuse landed stages."""
    h = hashlib.sha256(_code_version().encode())
    for p in sorted(paths):
        hpath, fs = _hadoop_path(spark, p)
        h.update(p.encode())
        if not fs.exists(hpath):
            h.update(b"missing")
            continue
        files = fs.listFiles(hpath, True)
        stats = []
        while files.hasNext():
            st = files.next()
            stats.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        for line in sorted(stats):
            h.update(line.encode())
    for x in params:
        h.update(x.encode())
    return h.hexdigest()[:24]


def land_once(df_builder, spark: SparkSession, name: str, fingerprint: str) -> DataFrame:
    """Land the DataFrame built by ``df_builder()`` once per fingerprint.

    The table is written to ``<work>/riskflow/<name>-<fingerprint>``; when a
    finished copy (with Spark's _SUCCESS marker) already exists it is read
    instead of being recomputed.  A writer goes to a unique folder first and
    the finished folder is renamed into place, so a reader never sees a
    partial table.
    """
    final = f"{work_dir(spark)}/riskflow/{name}-{fingerprint}"
    hfinal, fs = _hadoop_path(spark, final)
    jvm = spark.sparkContext._jvm
    if fs.exists(jvm.org.apache.hadoop.fs.Path(final + "/_SUCCESS")):
        return spark.read.parquet(final)
    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
    df_builder().write.mode("error").parquet(tmp)
    htmp, _ = _hadoop_path(spark, tmp)
    if not fs.exists(hfinal) and fs.rename(htmp, hfinal):
        return spark.read.parquet(final)
    return spark.read.parquet(tmp)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Operators that run Python on executors (``mapInPandas``,
    ``applyInPandasWithState``) pickle functions by reference to this
    package.  A zip of it is sent to the executors with ``addPyFile``, so it
    need not be installed there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    target = Path(tempfile.mkdtemp(prefix="riskflow-")) / "riskflow.zip"  # Spark's driver serves it to the executors
    with zipfile.ZipFile(target, "w") as zf:
        for p in sorted(_PACKAGE_DIR.rglob("*.py")):
            zf.write(p, Path("riskflow") / p.relative_to(_PACKAGE_DIR))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
