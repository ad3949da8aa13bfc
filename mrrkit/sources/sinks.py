"""Publishing results: views, fully replaced tables and the shared folder.

Views are recomputed on every read (``createOrReplaceTempView``).  Tables are
Parquet datasets replaced in full by Spark's overwrite mode: the file commit
protocol writes task output to a staging area and only moves it into place
when the job commits, so a lost executor only causes task retries, and a rerun
after a stopped job replaces whatever partial output the stopped run left.

Where results must be stored between runs (tables, lineage cuts, stream
progress) they go under the cluster's shared folder, read from the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHARED_CONF = "spark.checkpoint.dir"

# Version of the stored-state layout (bucketing, log partitioning).  State
# written under another layout is never read, so a changed layout starts
# from an empty state instead of misreading old files.
STATE_LAYOUT = "v3"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must be present.  For a single-machine
    (``local``) session that has none, a fresh folder is created and set as the
    checkpoint folder, so lineage cuts and stored tables still work in tests
    and notebooks.
    """
    configured = spark.conf.get(_SHARED_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="mrrkit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def _digest(location: str) -> str:
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]


def default_database(kind: str, location: str) -> str:
    """A database name of its own for each source location."""
    return f"{kind}_{_digest(location)}"


def default_output_root(spark: SparkSession, job: str = "tables", location: str = "") -> str:
    """Where a job stores its tables unless told otherwise.

    Tables are namespaced by job and source location, so two jobs that write a
    table of the same name (a report and the full mart refresh, say) never
    replace each other's files, while a rerun of one job over one source
    replaces its own tables in place.
    """
    return f"{shared_folder(spark)}/mrrkit_tables/{job}/{_digest(location)}"


def state_folder(spark: SparkSession, job: str, location: str) -> str:
    """A stable folder for one job's stored state over one source location.

    Stored state (incrementally merged tables, stream logs and stream
    checkpoints) must survive between runs, so it lives in the shared
    folder under a name derived from the job and the source it reads.
    """
    return f"{shared_folder(spark)}/mrrkit_state/{STATE_LAYOUT}/{job}/{_digest(location)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a dataset at ``path`` was fully written (its job committed)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view that is recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace the Parquet table at ``path`` in full and return a scan of it."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def publish_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the catalog table ``name`` (``database.table``) in full, stored at ``path``, and read it by name."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def cut_lineage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return a scan of it.

    The scan has no lineage back to ``df``'s inputs, and its files live in
    the shared folder, so it survives lost executors (unlike a local
    checkpoint or a cache).  Writing a table computes ``df`` once; an eager
    ``checkpoint()`` computes it twice, once to count and once to write.
    ``folder`` defaults to a fresh folder under ``<shared>/mrrkit_cuts``.
    """
    spark = df.sparkSession
    if folder is None:
        folder = f"{shared_folder(spark)}/mrrkit_cuts/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    Spark's dynamic partition overwrite stages the new files and swaps in
    each touched partition at job commit; other partitions stay as they are.
    Rewriting a partition from its full inputs is idempotent, which makes it
    safe to repeat after a failure.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
