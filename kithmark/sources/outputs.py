"""Writers that overwrite previous job output but refuse to delete unrelated files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kithmark.sources import filesystem

# Contents of a Spark output directory: part files, partition directories, markers and checksums.
_SPARK_OUTPUT_GLOB = "{part-*,shard=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"
_MODEL_OUTPUT_GLOB = "{metadata,stages}"


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that the path contains only previous output."""
    _check_safe_to_overwrite(df.sparkSession, path, _SPARK_OUTPUT_GLOB)
    # Dynamic overwrite would leave stale partitions behind when this run has no rows for them.
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and return a DataFrame that reads it back."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_model_path(spark: SparkSession, path: str) -> None:
    """Fail if saving a model at the path would replace anything but an earlier model."""
    _check_safe_to_overwrite(spark, path, _MODEL_OUTPUT_GLOB)


def _check_safe_to_overwrite(spark: SparkSession, path: str, allowed_glob: str) -> None:
    if filesystem.is_file(spark, path):
        raise FileExistsError(
            f"refusing to replace {path}: it is a file, not an output folder"
        )
    dir_glob = filesystem.escape_glob(path)
    if filesystem.count_matches(spark, f"{dir_glob}/*") > filesystem.count_matches(
        spark, f"{dir_glob}/{allowed_glob}"
    ):
        raise FileExistsError(
            f"refusing to replace {path}: it holds files that are no earlier output"
        )
