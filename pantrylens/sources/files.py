"""Read and write small metadata files on any file system Spark is configured for."""

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

GLOB_CHARACTER_PATTERN = r"[*?\[\]{}\\]"


def escape_glob(location: str) -> str:
    """Escape glob characters so that readers that expand globs match `location` literally."""
    return re.sub(GLOB_CHARACTER_PATTERN, r"\\\g<0>", location)


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(
        self, spark: SparkSession, location: str, checksums: bool = False
    ) -> None:
        """Set `checksums` to overwrite a Spark-written file, whose checksum is verified on read."""
        self.location = str(location)
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # On local disk, checksums are in sidecar files that cannot be renamed atomically with data.
        is_local = fs.getUri().getScheme() == "file"
        self._system = fs.getRawFileSystem() if is_local and not checksums else fs

    def child(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return posixpath.join(self.location, name)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path()).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of the directory or file at this location."""
        return self._system.getContentSummary(self._new_path(self.location)).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._system.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the location is a file."""
        return self._system.isFile(self._new_path(self.location))

    def has_suffix(self, *suffixes: str) -> bool:
        """Return whether the location or its last entry ends with one of `suffixes`."""
        if self.location.rstrip("/").endswith(suffixes):
            return True
        return (self.last_entry("") or "").endswith(suffixes)

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of the subdirectories of `name`."""
        statuses = self._system.listStatus(self._path(name)) if self.holds(name) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def last_entry(self, name: str) -> str | None:
        """Return the last non-hidden entry of directory `name` in sort order, or None."""
        if self.is_file():
            return None
        escaped_path = escape_glob(self.child(name))
        sorted_statuses = self._system.globStatus(
            self._new_path(posixpath.join(escaped_path, "[^._]*"))
        )
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any, *, replace: bool = False) -> None:
        """Write a JSON file atomically by renaming a hidden temporary file."""
        if not replace and self.holds(name):
            raise FileExistsError(f"another writer has written {self.child(name)}")
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self._system.mkdirs(target_path.getParent())
        if self._system.rename(temp_path, target_path):
            return
        if not replace:
            raise FileExistsError(f"another writer has written {self.child(name)}")
        self._rename_over(temp_path, target_path)

    def _rename_over(self, temp_path: Any, target_path: Any) -> None:
        """Rename with overwrite, since a plain rename on e.g. HDFS fails if the target exists."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(temp_path, target_path, options)

    def _path(self, name: str = "") -> Any:
        return self._new_path(self.child(name))

    def _java(self, class_name: str) -> Any:
        return getattr(self._gateway.jvm, class_name)
