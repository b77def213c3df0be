"""File utilities that use the same Hadoop file systems and credentials as Spark."""

import json
import uuid
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# By default, a file stream silently skips files more than a week older than the newest one,
# which can drop late-arriving files moved into the source directory.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings tuned for reading many small files.

    By default, Spark assigns only 32 files to a task, so the output files are small too, and a
    stream launches one task per new file just to look up its size.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_input_paths(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, normalized to match Spark's readers."""
    spark = df.sparkSession
    # Serialize to JSON to fetch all paths from the JVM in one Py4J call instead of one per file.
    mapper = spark._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    uris = json.loads(mapper.writeValueAsString(df._jdf.inputFiles()))
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in uris]
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if the path or glob pattern has no matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"input not found: {path}")


def require_source_outside_targets(
    spark: SparkSession, source: str, *targets: str
) -> None:
    """Raise `ValueError` if overwriting any of the `targets` would delete `source`."""
    qualified_source = qualify_path(spark, source) + "/"
    for target in targets:
        if qualified_source.startswith(qualify_path(spark, target) + "/"):
            raise ValueError(
                f"the input {source} lies in {target}, which this job replaces"
            )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted on application exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the data files under `path`."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    [(file_count, digest)] = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).collect()
    return f"{file_count}-{digest}"
