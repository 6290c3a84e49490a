"""Where jobs keep intermediate and output data, and how they cut lineage.

All job outputs, checkpoints and state live under one *shared root*: the
folder named by the session's ``spark.checkpoint.dir`` (or an explicit
``SparkContext.setCheckpointDir``). On a cluster that folder must be on
storage every executor can reach, so a lost executor never loses data.
Only a local-mode session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session, setting the checkpoint dir if needed."""
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        # setCheckpointDir appends a random sub folder; its parent is the chosen root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for job state"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="sluice-")
    sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/sluice/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return the re-read frame.

    This cuts lineage (a lost executor does not force recomputation from the
    sources) and makes row identity stable for the steps that follow.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = 2_000_000,
    max_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven.

    ``small`` is written once to the checkpoint folder, and its rows and bytes
    are summed up from that copy. Within ``max_rows`` and ``max_bytes`` it is
    broadcast, so ``big`` is never shuffled and a hot key costs nothing. Beyond
    that the same copy takes part in a shuffle join, where adaptive execution
    splits skewed partitions. Nothing stays in Spark's cache, so a later run
    never sees the rows of an earlier one.

    A ``small`` side that is a plain read (no aggregation or other step that
    shrinks it) whose estimated size already exceeds ``max_bytes`` skips the
    check: counting it would cost a full extra pass for nothing.
    """
    if not _shrinks(small) and estimated_bytes(small) > max_bytes:
        return big.join(small, on, how)
    small = materialize(small)
    size = small.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(small)).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def _row_bytes(df: DataFrame) -> Column:
    """Bytes a row takes in memory: 8 for each column, and the text of what has no fixed width."""
    texts = []
    for name, kind in df.dtypes:
        value = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            texts.append(F.octet_length(value))
        elif kind.startswith(("array", "map", "struct")):
            texts.append(F.octet_length(F.to_json(F.struct(value))))
    return sum((F.coalesce(t, F.lit(0)) for t in texts), F.lit(8 * (len(df.columns) + 1)))


_SHRINKING = ("Aggregate", "Window", "Limit", "Deduplicate", "Sample", "Generate", "Union", "Join", "LogicalRDD")


def _shrinks(df: DataFrame) -> bool:
    """Whether the optimized plan has a step after which Spark's size estimate is unreliable."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(op in plan for op in _SHRINKING)


def estimated_bytes(df: DataFrame) -> int:
    """Size in bytes that the optimizer estimates for a frame."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (for example an empty landing folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """All files below ``path``: full paths by paths relative to it, in order."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root, found, files = fs.makeQualified(hpath).toString().rstrip("/"), fs.listFiles(hpath, True), {}
    while found.hasNext():
        file = found.next().getPath().toString()
        files[file[len(root) + 1 :]] = file
    return dict(sorted(files.items()))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, or None if it is empty."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def tuned_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions target ``partition_bytes`` each (at least three per
    core); adaptive execution then merges small ones and splits skewed join
    partitions at runtime. Pass the result to ``SparkSession.builder.config``.
    """
    partitions = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(min(partitions, 200_000)),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
