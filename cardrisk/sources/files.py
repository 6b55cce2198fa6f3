"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([][{},*?\\])", r"\\\1", path)


def file_url_to_path(url_col: str) -> Column:
    """Decode a column of file URLs reported by Spark into paths that its readers accept."""
    return url_decode(replace(url_col, lit("+"), lit("%2B")))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `size` and `modified` time of each non-hidden, non-empty file at a path, directory or glob.

    Spark performs the listing, in parallel if there are many directories. No files are opened.
    """
    try:
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).selectExpr(
            "'' AS path", "id AS size", "timestamp(NULL) AS modified"
        )
    size = col("length").alias("size")
    modified = col("modificationTime").alias("modified")
    return files_df.filter("length > 0").select(
        file_url_to_path("_metadata.file_path").alias("path"), size, modified
    )


class Location:
    """A file or directory on a Hadoop file system, addressed by any path or URL that Spark's readers accept."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._system = self._path.getFileSystem(self._configuration)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def first_line(self) -> str:
        """Read only the first line of the file, decompressing it if necessary."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._configuration)
        codec = codec_factory.getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            return getattr(self._jvm, "java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def publish(self, line: str, staging_path: str) -> None:
        """Create the file by writing to `staging_path` and renaming it, so readers never see a partial write."""
        hadoop_staging_path = self._path_of(staging_path)
        stream = self._system.create(hadoop_staging_path, False)
        try:
            stream.write(bytearray(f"{line}\n", "utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(hadoop_staging_path, self._path):
            raise FileExistsError(
                f"another writer has already published {self._path.toString()}"
            )

    def new_temporary_folder(self, name: str) -> "TemporaryFolder":
        """Create a subdirectory that is deleted on `discard()` or when the application exits."""
        path = self._path_of(self._path, name)
        if self._system.exists(path) or not self._system.mkdirs(path):
            raise FileExistsError(f"cannot make a new folder at {path.toString()}")
        return TemporaryFolder(self._system, path)


class TemporaryFolder:
    """A temporary directory created by this run. The library never deletes any other kind of path."""

    def __init__(self, fs, path):
        self._system = fs
        self._path = path
        self.path: str = path.toString()
        fs.deleteOnExit(path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
