"""Directory operations built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import re
import time
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It can only be removed if `create_own` created it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_own = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, resolved against this session's default file system and working directory."""
        return self._file_system.makeQualified(self._location).toString()

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._location).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        ]

    def data_files(self) -> list[str]:
        """List entry names in the order Spark wrote them, excluding hidden entries that Spark's readers ignore."""
        names = (name for name in self.names() if not name.startswith(("_", ".")))
        return sorted(
            names, key=lambda name: [int(number) for number in re.findall(r"\d+", name)]
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._file_system.create(self._entry(name))) as file:
            file.write(text.encode())

    def hand_over(self, file_names: Sequence[str], target: "Folder") -> None:
        """Publish files to `target`, which may be this directory, so a streaming file source reads them in order.

        The file source orders by modification time. Object stores cannot set it, but update it when a file is moved.
        """
        existing_mtimes = [
            status.getModificationTime()
            for status in self._file_system.listStatus(target._location)
        ]
        for mtime_ms, name in enumerate(
            file_names, start=max([time.time_ns() // 10**6, *existing_mtimes]) + 1
        ):
            self._file_system.setTimes(self._entry(name), mtime_ms, -1)
            if target.path != self.path and not self._file_system.rename(
                self._entry(name), target._entry(name)
            ):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def create_own(self) -> None:
        """Create the directory, which must not exist yet, and mark it as owned so that it can be removed."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._is_own = True

    def move_to(self, target: "Folder") -> None:
        target.parent.create()
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")
        self._is_own, target._is_own = False, self._is_own

    def remove(self) -> None:
        self._require_own()
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._require_own()
        self._file_system.deleteOnExit(self._location)

    def _entry(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def _require_own(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self.path} was not created in this run")
