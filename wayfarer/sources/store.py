"""Year-partitioned Parquet stores for cleaned data and reports.

Writes replace only the ``Year=<y>`` partitions present in the written data
(dynamic partition overwrite), so a run for some years leaves the others as
they were, and rerunning after a failure converges to the same store: Spark
stages each task's files and swaps whole partitions in at commit. Reads filter
on the partition column, so only the chosen years' folders are listed and read.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def write_years(df: DataFrame, path: str, partition: str = "Year", rebalance: bool = False,
                years: Iterable[int] = ()) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it holds.

    ``years`` are those the run covers: one of them without rows in ``df`` gets
    an empty partition in place of what an earlier run left there. That also
    gives a store without any rows its schema.

    Each task writes one file per year it holds. Inputs arriving one year per
    file give one file per task; for inputs that mix years in every task,
    ``rebalance=True`` adds one shuffle by year in which adaptive execution
    cuts large years into advisory-size pieces and merges small ones, so each
    year gets a few well-sized files.
    """
    finish_swaps(df.sparkSession, path)
    if rebalance:
        df = df.hint("rebalance", partition)
    written = Observation()
    (
        df.observe(written, F.collect_set(partition).alias("years"))
        .write.partitionBy(partition)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )
    years = set(years)
    if years:
        none = df.sparkSession.createDataFrame([], df.drop(partition).schema)
        for year in sorted(years - set(written.get["years"])):
            none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={year}")


def read_years(
    spark: SparkSession,
    path: str,
    years: Sequence[int] | None = None,
    partition: str = "Year",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a year-partitioned store, pruned to ``years`` when given.

    The partition column comes back as ``int`` and first, as it was written.
    With the ``schema`` of what was written, a store without any rows or files
    reads as an empty table. A partition that a stopped compaction has taken out
    of its place is read from where it lies (see :func:`pending_swaps`).
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    waiting = {name: folder for name, folder in pending_swaps(spark, path).items() if name.startswith(f"{partition}=")}
    parts = [reader.parquet(folder).withColumn(partition, F.lit(name.partition("=")[2])) for name, folder in waiting.items()]
    if not waiting or stored_years(spark, path, partition) - {int(name.partition("=")[2]) for name in waiting}:
        parts.append(reader.option("basePath", path).parquet(path))
    df = parts[-1].withColumn(partition, F.col(partition).cast("int"))
    for part in parts[:-1]:
        df = df.unionByName(part.withColumn(partition, F.col(partition).cast("int")), allowMissingColumns=True)
    if years is not None:
        df = df.where(F.col(partition).isin([int(y) for y in years]))
    rest = [c for c in df.columns if c != partition]
    return df.select(partition, *rest)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table, replacing what the path held."""
    df.write.mode("overwrite").parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    When the session names none and Spark runs in local mode (tests, a
    laptop), a fresh folder under the system temporary directory is taken
    and registered as the checkpoint folder. On a cluster an unset folder is
    an error: a machine-local folder is not visible to other executors.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder all executors share; "
            "jobs keep their stores and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="wayfarer-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set(CHECKPOINT_CONF, folder)
    except Exception:
        # Some sessions refuse runtime changes to core settings; the
        # checkpoint folder registered above is found on the next call.
        pass
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def stored_years(spark: SparkSession, path: str, partition: str = "Year") -> set[int]:
    """Years that a store has a partition for, with or without rows."""
    names = [name.partition("=") for name in [*_names(spark, path), *pending_swaps(spark, path)]]
    return {int(value) for name, _, value in names if name == partition and value.isdigit()}


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; nothing if it doesn't exist."""
    fs, p, _ = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def files_in(spark: SparkSession, path: str) -> list[str]:
    """The files of a folder by name, without hidden ones; a file stands for itself."""
    fs, p, _ = _fs(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        return [path]
    found = [st.getPath() for st in fs.listStatus(p) if st.isFile()]
    return sorted(str(f) for f in found if f.getName()[0] not in "._")


# --- swapping partitions ------------------------------------------------------
# A partition folder can't be exchanged for another in one step. A swap first
# moves the old folder to ``_swaps/<run>/old`` and then the new one, complete with
# its _SUCCESS marker, from ``_swaps/<run>/new`` to its place. Stopped between the
# two, the new folder is the partition: readers take it from there, and the next
# writer finishes the move. Spark doesn't read folders whose names begin with "_".

SWAPS = "_swaps"


def pending_swaps(spark: SparkSession, path: str) -> dict[str, str]:
    """Partitions (``Year=2015``) that are out of their place, with the folder that holds their rows."""
    base, found = f"{path.rstrip('/')}/{SWAPS}", {}
    for run in _names(spark, base):
        new, old = _names(spark, f"{base}/{run}/new"), _names(spark, f"{base}/{run}/old")
        for name in set(new) & set(old):
            if not path_exists(spark, f"{path.rstrip('/')}/{name}"):
                found[name] = f"{base}/{run}/new/{name}"
    return found


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Move partitions that a stopped swap left out of their place back into it. For writers only."""
    for name, folder in pending_swaps(spark, path).items():
        move(spark, folder, f"{path.rstrip('/')}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; its new parent is made if needed, and the target must not exist."""
    fs, p, jvm = _fs(spark, target)
    if fs.exists(p):
        raise FileExistsError(target)
    fs.mkdirs(p.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), p):
        raise OSError(f"could not move {source} to {target}")


# --- versioned tables ---------------------------------------------------------
# A keyed table that is rewritten as a whole (a merge) cannot overwrite the
# files it is reading. Each merge therefore writes a new version folder
# ``v=<n>``; a version counts once Spark's commit has written its _SUCCESS
# marker, so a merge stopped part-way leaves an incomplete folder that
# readers skip and the next attempt overwrites.

def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            ok = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            if ok and name[2:].isdigit():
                out.append(int(name[2:]))
    return sorted(out)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version, or None for an empty table."""
    vs = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={vs[-1]}" if vs else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder for the next version to write."""
    vs = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={(vs[-1] + 1) if vs else 1}"
