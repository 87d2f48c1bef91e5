"""Folder operations on any Hadoop-compatible file system, using the cluster's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding those Spark hides. Empty if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the ``<prefix><n>`` entries in ``folder``, in ascending order."""
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_children(spark, folder)
        if name.startswith(prefix)
    )


class ManagedFolder:
    """A folder with a generated, unique name. This is the only kind of path that the library moves or deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid4().hex}"

    def move_to(self, destination: str, *, child: str = "") -> None:
        """Rename the folder, or one of its children, to ``destination``, which must not exist yet."""
        file_system, source_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{child}"
        )
        _, target_path = _resolve_hadoop_path(self._spark, destination)
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(
                f"Could not move {source_path.toString()} to {destination}; is another run writing there?"
            )

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(hadoop_path)
