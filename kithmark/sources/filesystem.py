"""File operations on any Hadoop-compatible file system available to the Spark session."""

import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

Paths = str | Sequence[str]

# Spark writes this marker to an output directory once all part files are committed.
SUCCESS_MARKER = "_SUCCESS"

_SPARK_METADATA_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


def as_list(paths: Paths) -> list[str]:
    """Normalize a path or sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves consistently on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a path or glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern without fetching each one from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the data files for a path or glob pattern as sorted, fully qualified paths."""
    matched_paths = expand_glob(spark, pattern)
    if not matched_paths:
        return []
    df = spark.read.text(
        [escape_glob(path) for path in matched_paths], recursiveFileLookup=True
    )
    return sorted(from_uri(uri) for uri in df.inputFiles())


def list_hidden_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list paths that Spark readers skip due to a ``_`` or ``.`` prefix, excluding Spark metadata."""
    hidden = [
        path
        for path in expand_glob(spark, pattern)
        if _basename(path)[:1] in ("_", ".") and is_file(spark, path)
    ]
    while count_matches(spark, f"{pattern}/*"):
        hidden += expand_glob(spark, f"{pattern}/[_.]*")
        pattern += "/[^_.]*"
    return [
        path
        for path in hidden
        if not _SPARK_METADATA_PATTERN.fullmatch(_basename(path))
    ]


def read_first_bytes(spark: SparkSession, pattern: str, num_bytes: int) -> bytes:
    """Return up to ``num_bytes`` from the first non-empty data file at or under a pattern, or empty bytes if none."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        if status.isDirectory():
            header = read_first_bytes(
                spark, f"{escape_glob(status.getPath().toString())}/[^_.]*", num_bytes
            )
        else:
            with closing(fs.open(status.getPath())) as stream:
                header = bytes(stream.readNBytes(num_bytes))
        if header:
            return header
    return b""


def from_uri(uri: str) -> str:
    """Convert a percent-encoded Spark file URI to a fully qualified path."""
    return unquote(uri).replace(":///", ":/", 1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_unreadable_path(error: Exception) -> str | None:
    """Extract the fully qualified path from a Spark ``FAILED_READ_FILE`` error, or return None for other errors."""
    match = re.search(
        r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\. ",
        str(error),
    )
    return from_uri(match[1]) if match else None


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def check_job_paths(spark: SparkSession, input_paths: Paths, output_path: str) -> None:
    """Fail before any work is done if an input is missing, or the output would replace it or become part of it."""
    if not as_list(input_paths):
        raise ValueError("at least one input path is needed")
    output_prefix = qualify_path(spark, output_path).rstrip("/") + "/"
    for pattern in as_list(input_paths):
        matched_paths = expand_glob(spark, pattern)
        if not matched_paths:
            raise FileNotFoundError(f"input not found: {pattern}")
        if any(f"{path}/".startswith(output_prefix) for path in matched_paths):
            raise ValueError(
                f"the output {output_path} would replace the input {pattern}"
            )
        if any(output_prefix.startswith(f"{path}/") for path in matched_paths):
            raise ValueError(
                f"the output {output_path} lies inside the input {pattern}"
            )


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a single UTF-8 file, overwriting any existing file. Intended for reports, not tables."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file written by :func:`write_small_file`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
