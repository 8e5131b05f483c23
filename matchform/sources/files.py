"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether `output_dir` has the `_SUCCESS` marker of a completed Spark write."""
    return bool(glob_paths(spark, f"{output_dir}/_SUCCESS"))


def require_input(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if no file or directory matches `path`."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ValueError if either path contains the other, to prevent a job from overwriting its own input."""
    input_prefix, output_prefix = (
        qualify_path(spark, path) + "/" for path in (input_path, output_path)
    )
    if input_prefix.startswith(output_prefix) or output_prefix.startswith(input_prefix):
        raise ValueError(f"The output {output_path} overlaps the input {input_path}")


def require_replaceable(spark: SparkSession, output_dir: str) -> None:
    """Raise FileExistsError if `output_dir` contains anything other than Spark output files.

    Overwriting deletes the whole directory, so this guards against data loss from a mistyped output path.
    """
    file_system, path = _get_filesystem_and_path(spark, output_dir)
    if file_system.exists(path):
        _, spark_output_glob = _get_filesystem_and_path(
            spark, output_dir + "/{part-*,_SUCCESS,_temporary,.*.crc}"
        )
        if len(file_system.listStatus(path)) > len(
            file_system.globStatus(spark_output_glob) or []
        ):
            raise FileExistsError(
                f"{output_dir} is not an earlier output, and will not be replaced"
            )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with scheme and host, so that it resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
