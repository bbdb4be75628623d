"""Read whole files into a DataFrame, one row per file."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointframe.filesystem import HadoopFolder
from pointframe.plans.execution import create_local_dataframe
from pointframe.plans.expand import expand_rows
from pointframe.sources.line_scanner import open_file

_TASK_BYTES = 64 << 20
# Metadata and temporary files that Spark and Hadoop write alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_"
)


class FileListing:
    """Recursive listing of a path, including the empty and hidden files that Spark's readers skip."""

    def __init__(self, spark: SparkSession, path: str):
        folder = HadoopFolder(spark, path)
        skipped_files = []
        self.n_bytes = self.largest = 0
        for file, size in folder.files(skip=_METADATA_FILE_PATTERN.fullmatch):
            self.n_bytes, self.largest = self.n_bytes + size, max(self.largest, size)
            path_parts = (
                file.split("/")[folder.path.count("/") + 1 :] or file.split("/")[-1:]
            )
            if not size or any(
                part.startswith(".") or (part.startswith("_") and "=" not in part)
                for part in path_parts
            ):
                skipped_files.append((file, size))
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        # Spark assigns only a few dozen files per task, so without coalescing, Python startup costs more than the read.
        n_partitions = max(
            spark.sparkContext.defaultParallelism, self.n_bytes // _TASK_BYTES
        )
        self._ordinary = (
            files_df.withColumnRenamed("path", "file")
            .filter(col("length") > 0)
            .coalesce(n_partitions)
        )
        self._passed_over = (
            create_local_dataframe(spark, skipped_files, "file string, length bigint")
            if skipped_files
            else None
        )

    def contents(self, max_bytes: int | None = None) -> DataFrame:
        """Return ``file`` and ``content`` for each file, excluding those larger than ``max_bytes`` if given."""
        within_limit = col("length") <= (
            self.largest if max_bytes is None else max_bytes
        )
        files_df = self._ordinary.filter(within_limit).select("file", "content")
        if self._passed_over is None:
            return files_df
        return files_df.union(
            expand_rows(
                self._passed_over.filter(within_limit),
                _read_whole_file,
                "content binary",
                ["length"],
            )
        )

    def larger_than(self, n_bytes: int) -> DataFrame:
        """Return ``file`` and ``length`` for each file larger than ``n_bytes``."""
        files_df = self._ordinary.select("file", "length")
        return (
            files_df if self._passed_over is None else files_df.union(self._passed_over)
        ).filter(col("length") > n_bytes)


def _read_whole_file(row: dict) -> Iterator[tuple]:
    if not row["length"]:
        yield (b"",), 0
        return
    with open_file(row["file"]) as stream:
        yield (stream.read(),), row["length"]
