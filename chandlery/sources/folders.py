"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}\\"


class Folder:
    """A directory accessed with the session's Hadoop configuration. Has no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        # Spark would treat the path as a glob, match nothing and read the table as empty.
        if any(character in str(path) for character in _GLOB_CHARACTERS):
            raise ValueError(
                f"The path {path} must not contain any of {_GLOB_CHARACTERS}"
            )
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def create(self, relative_path: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._at(relative_path))

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the directory, or a path under it, exists."""
        return self._files.exists(self._at(relative_path))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._at("")).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob, relative to the directory."""
        if not (statuses := self._files.globStatus(self._at(pattern))):
            return []
        # Fetch all paths as a single string to avoid several JVM round trips per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.removeprefix(f"{self.path}/") for path in joined_paths.split("\0")]

    def mark(self, relative_path: str) -> None:
        """Create an empty marker file, which appears atomically on every file system."""
        self._files.create(self._at(relative_path)).close()

    def move(self, source: str, target: str) -> None:
        """Rename a path within the directory."""
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self.path}")
