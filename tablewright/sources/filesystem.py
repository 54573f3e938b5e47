"""List directories and read and write small files through the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

PATHS_PER_CALL = 10_000


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first candidate path that exists, for inputs with several possible locations."""
    for path in candidates:
        if exists(spark, path):
            return str(path)
    raise FileNotFoundError(
        f"None of these paths exists: {', '.join(map(str, candidates))}"
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_files(df: DataFrame) -> Iterator[str]:
    """Yield the input file paths, fetched in batches because ``df.inputFiles()`` makes two JVM calls per path."""
    paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    for start in range(0, paths.length(), PATHS_PER_CALL):
        yield from paths.slice(start, start + PATHS_PER_CALL).mkString("\n").split("\n")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes. It must fit in driver memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()
