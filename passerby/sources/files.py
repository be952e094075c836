"""Directory listing and state file I/O on any file system that Spark is configured for."""

import hashlib
import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# SQL expression for a row's source file path. Spark percent-encodes it, so decode it to match directory listings.
FILE_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# A safe delimiter, since it cannot occur in a path.
_SEPARATOR = "\0\0"


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or subdirectory."""

    name: str
    path: str
    is_folder: bool
    modified_at: datetime
    size: int

    @property
    def version(self) -> str:
        """A hash of the path, modification time and size."""
        return hashlib.sha256(
            f"{self.path}\0{self.modified_at.isoformat()}\0{self.size}".encode()
        ).hexdigest()[:32]


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith((".", "_"))


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers don't expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the session's Hadoop file systems: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._made: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path`` (absolute, with its scheme), as it appears in listings."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """List a directory's names, sorted and including hidden ones. Joining them in the JVM avoids a Py4J call per name."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        object_array = self._gateway.new_array(
            getattr(self._jvm, "java.lang.Object"), len(paths)
        )
        getattr(self._jvm, "java.lang.System").arraycopy(
            paths, 0, object_array, 0, len(object_array)
        )
        joined_paths = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join(
            object_array, _SEPARATOR
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split(_SEPARATOR) if path
        )

    def entry(self, path: str) -> FileEntry:
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        return FileEntry(
            hadoop_path.getName(),
            self.qualified(path),
            status.isDirectory(),
            modified_at,
            status.getLen(),
        )

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's non-hidden entries, sorted by name."""
        return [
            self.entry(f"{directory}/{name}")
            for name in self.names(directory)
            if not is_hidden(name)
        ]

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file."""
        stream = self._open(path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, such as a state file."""
        return self.head(path, self.entry(path).size).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically overwrite a file with ``text``, so an interruption leaves either the old or the new content."""
        self._put(path, text, "OVERWRITE")

    def write_new(self, path: str, text: str) -> None:
        """Atomically create a file containing ``text``. Raises if the file already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already.")
        self._put(path, text, "NONE")

    def _put(self, path: str, text: str, rename_option: str) -> None:
        fs, temp_path = self._locate(f"{path}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = getattr(rename_enum, rename_option)
        file_context = getattr(
            self._jvm, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(fs.getUri(), self._settings)
        file_context.rename(
            fs.makeQualified(temp_path), fs.makeQualified(self._path(path)), options
        )

    def copy(self, path: str, target_path: str) -> None:
        """Stream a file's bytes into a new file."""
        fs, hadoop_path = self._locate(target_path)
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        io_utils.copyBytes(
            self._open(path), fs.create(hadoop_path, False), self._settings, True
        )

    def _open(self, path: str):
        """Open a file. Local file names containing a colon skip checksums, as Hadoop can't build their checksum path."""
        fs, hadoop_path = self._locate(path)
        if ":" in path.rpartition("/")[2] and fs.getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs.open(hadoop_path)

    def rename(self, path: str, target_path: str) -> None:
        """Rename a file within the same file system."""
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._path(target_path)):
            raise OSError(f"Could not rename {path} to {target_path}.")

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        self._made.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Recursively delete a directory created by this instance. Raises for any other path."""
        if path not in self._made:
            raise PermissionError(f"{path} was not created by this run.")
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
