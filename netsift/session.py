"""Session helpers: size-checked broadcast joins and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Column | list[str],
    how: str,
    max_broadcast_rows: int,
) -> DataFrame:
    """Join `small` onto `big`, broadcasting it only when it is proven small.

    The row count of `small` is measured first (a cheap aggregate over a
    small table); above `max_broadcast_rows` the join is left to the
    planner, which shuffles both sides and lets adaptive execution split
    skewed partitions.
    """
    rows = small.count()
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def by_seq(rows: DataFrame) -> DataFrame:
    """`rows` dealt over all tasks by `seq`, where the scored columns of a line meet again.

    The rows are shuffled once, before the costly text rules instead of after
    them, so those run in all tasks however few files the rows come from.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "seq")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the folder that
    `spark.checkpoint.dir` (or `setCheckpointDir`) names.

    Executors and the Spark driver must share that folder, so there is no
    default: without it a job stops here instead of writing to a local disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share; jobs write their tables there")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as parquet at the fresh folder `path` and read it back, cutting lineage.

    The folder must not exist yet: nothing is ever replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of `df` where `condition` holds, by exploding an empty array for
    the others. Unlike a filter, this is not pushed below the projections
    that compute the condition's inputs, so an expensive column (such as the
    masked message) is never copied into the condition once per use."""
    return df.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_keep")


def _path(spark: SparkSession, path: str):
    """`path` and its file system, which may be any that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _delete_folder(spark: SparkSession, path: str) -> None:
    p, files = _path(spark, path)
    files.delete(p, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    p, files = _path(spark, path)
    return files.exists(p)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give the folder at `path` its final name in one step; nothing may stand there yet."""
    p, files = _path(spark, path)
    if folder_exists(spark, target) or not files.rename(p, _path(spark, target)[0]):
        raise FileExistsError(f"cannot move {path} to {target}")


class Stager:
    """Materialises intermediate tables of one job run.

    Each stage is written as parquet under one fresh folder of the shared
    work area (`spark.checkpoint.dir`), so a lost executor never forces the
    plan before it to be recomputed, and later steps that read a stage twice
    scan a table instead of re-running its lineage. `close()` removes that
    folder — only ever the folder this object created.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._count = 0
        self._kept: list[DataFrame] = []

    def __call__(self, df: DataFrame, name: str = "stage") -> DataFrame:
        self._count += 1
        return write_table(df, f"{self.root}/{self._count:02d}-{name}")

    def cached(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Keep `df` on the executors until `close()`, for steps that read it more than once.

        It is computed with the first job that needs it, keeps its
        partitioning, and lost parts are computed again from what came before.
        """
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def close(self) -> None:
        while self._kept:
            self._kept.pop().unpersist()
        if self._count:
            _delete_folder(self.spark, self.root)
            self._count = 0


def materialized(spark: SparkSession, name: str, build: Callable[[Stager], DataFrame]) -> DataFrame:
    """Run `build` with a stager for its intermediate tables, write its result
    to a fresh folder of the work area, drop the intermediates and return the
    written table."""
    stage = Stager(spark, name + "-stages")
    try:
        return write_table(build(stage), work_dir(spark, name))
    finally:
        stage.close()
