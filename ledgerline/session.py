"""Session helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder named by ``spark.checkpoint.dir`` (or one already set on
    the context).  Only when the session names none is ``fallback``, else a
    folder under the session's warehouse folder (shared storage), set as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    target = configured or fallback or f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_concurrently(task, items, workers: int = 6) -> list:
    """Run independent table loads as concurrent Spark jobs; results in the order of ``items``.

    Spark schedules jobs submitted from several threads side by side, so small
    independent loads share the cluster instead of queueing one after another.
    The first error is raised after all loads finish.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        futures = [pool.submit(task, item) for item in items]
        return [f.result() for f in futures]


def _path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_size(spark: SparkSession, folder: str) -> int:
    """Bytes stored under a folder of any file system that Spark reads; 0 if there is none."""
    path, files = _path(spark, folder)
    return files.getContentSummary(path).getLength() if files.exists(path) else 0


def path_exists(spark: SparkSession, name: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    path, files = _path(spark, name)
    return files.exists(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller has written itself."""
    path, files = _path(spark, folder)
    files.delete(path, True)
