"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyboard.session import ensure_checkpoint_dir


class FileSystem:
    """Wrapper around the file system for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._context = spark.sparkContext
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(self._settings)

    def is_mounted_disk(self) -> bool:
        """Return whether this is a local or OS-mounted file system (the ``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return ``path`` as an absolute path, without scheme or host."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def parent(self, path: str) -> str:
        """Return the parent directory of ``path``."""
        return self._files.makeQualified(self._path(path)).getParent().toString()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List the entry names that start with ``prefix``; empty if the directory is missing."""
        statuses = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if name.startswith(prefix)]

    @contextmanager
    def staging(self, directory: str) -> Iterator[str]:
        """Yield a unique staging path inside ``directory`` that is hidden from its readers.

        Anything left at that path, such as the output of a failed write, is deleted on exit.
        """
        staging_path = f"{directory}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._files.delete(self._path(staging_path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def write_lines(self, lines: DataFrame, path: str, append: bool = False) -> None:
        """Replace ``path`` with a single text file; with ``append``, existing lines come first.

        Tasks write part files, which are then concatenated in partition order.
        """
        io_utils = self._context._jvm.org.apache.hadoop.io.IOUtils
        with self.staging(self.parent(path)) as staging_path:
            lines.write.text(staging_path, compression="none")
            part_names = sorted(
                self.names(staging_path, "part-"), key=lambda name: (len(name), name)
            )
            existing_paths = [path] if append and self.exists(path) else []
            with closing(
                self._files.create(self._path(f"{staging_path}/whole"))
            ) as out_stream:
                for input_path in [
                    *existing_paths,
                    *(f"{staging_path}/{name}" for name in part_names),
                ]:
                    with closing(self._files.open(self._path(input_path))) as in_stream:
                        io_utils.copyBytes(in_stream, out_stream, self._settings, False)
            self.replace_file(f"{staging_path}/whole", path)

    def replace_file(self, source: str, target: str) -> None:
        """Rename a file, overwriting any existing file at ``target``."""
        if self._files.isDirectory(self._path(target)):
            raise IsADirectoryError(target)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(self._path(source), self._path(target), options)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it recursively on exit."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).staging(checkpoint_dir) as scratch_dir:
        yield scratch_dir
