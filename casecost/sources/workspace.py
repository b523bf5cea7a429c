"""Where jobs keep their outputs and intermediate tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` so every executor sees the same files. Only a local
session without that setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder: the configured checkpoint folder itself.

    Spark keeps its own checkpoints in a new folder below it for each session;
    what jobs store beside that is found again by later sessions.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="casecost-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the shared work folder, in the same order.

    Uses of the result read it back, also after an executor is lost. The shuffle
    files it was made from are removed at once: by default Spark keeps them until
    the driver happens to collect its garbage, so those of all steps would pile up.
    """
    work_root(df.sparkSession)
    conf, removed = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(removed)
    conf.set(removed, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, as plans keep the setting they were made under
    finally:
        conf.set(removed, before)


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def streamed_version(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> str:
    """Names a source folder and the state of those of ``tables`` in it that are single files.

    Tables that are folders grow by new files, and streams go on with them. A single
    file only changes by being replaced, after which streams of it start anew. Other
    files in the folder don't matter.
    """
    root = source_dir.rstrip("/")
    files = [(t, stored_version(spark, path)) for t in sorted(tables) if is_file(spark, path := f"{root}/{t}.parquet")]
    return f"{root}|{files}"


def completed(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Numbered folders ``<prefix><number>-<anything>`` under ``root`` whose write
    finished, by number. A number written twice counts once."""
    found = {}
    for name in list_dirs(spark, root):
        if name.startswith(prefix) and exists(spark, f"{root}/{name}/_SUCCESS"):
            found.setdefault(int(name.removeprefix(prefix).split("-")[0]), name)
    return dict(sorted(found.items()))


def numbered(root: str, prefix: str, number: int) -> str:
    """A new folder for what :func:`completed` lists; an unfinished one is never reused."""
    return f"{root}/{prefix}{number:012d}-{uuid.uuid4().hex[:8]}"


def stored_bytes(spark: SparkSession, path: str) -> int | None:
    """Bytes stored under ``path`` from file-system metadata, None if absent."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    return int(fs.getContentSummary(p).getLength())


def stored_version(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """(modification time, bytes, files) under ``path``; changes when it is rewritten."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return int(fs.getFileStatus(p).getModificationTime()), int(summary.getLength()), int(summary.getFileCount())
