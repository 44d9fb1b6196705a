"""Storage locations accessible from both Spark and Python tasks."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# URI schemes of object stores, which do not support atomic folder renames.
_OBJECT_STORES = ("s3", "s3a", "s3n", "gs")


def is_absolute(location: str) -> bool:
    """Return whether the location is an absolute path or a URI."""
    return location.startswith("/") or _URI.fullmatch(location) is not None


def escape_glob(text: str) -> str:
    """Escape Hadoop glob characters so that the text matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


@dataclass(frozen=True)
class Location:
    """A file or folder, addressed by `uri` in Spark and by `path` on `fs` in Arrow."""

    scheme: str
    host: str
    key: str
    fs: arrow_fs.FileSystem
    fs_root: str

    @classmethod
    def of(
        cls, spark: SparkSession, location: str | os.PathLike | Location
    ) -> Location:
        """Resolve a URI, or a plain path on the session's default file system."""
        if isinstance(location, Location):
            return location
        location = os.fspath(location)
        if not _URI.fullmatch(location):
            default_fs = spark.sql("SET fs.defaultFS").first().value
            location = default_fs.removesuffix("/") + os.path.abspath(location)
        parts = _URI.fullmatch(location)
        scheme = parts["scheme"]
        host = parts["host"] or ""
        if scheme == "file":
            fs, fs_root = arrow_fs.LocalFileSystem(), ""
        else:
            arrow_uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(host, safe=':@')}/"
            )
            fs, fs_root = arrow_fs.FileSystem.from_uri(arrow_uri)
        return cls(
            scheme, host, _normalize_key(parts["path"] or ""), fs, fs_root.rstrip("/")
        )

    def __truediv__(self, relative_path: str) -> Location:
        return self._at(f"{self.key}/{relative_path}")

    def _at(self, key: str) -> Location:
        return Location(
            self.scheme, self.host, _normalize_key(key), self.fs, self.fs_root
        )

    @property
    def uri(self) -> str:
        return f"{self.scheme}://{self.host}/{self.key}"

    @property
    def literal_uri(self) -> str:
        """The URI with glob characters escaped, as required by Spark's readers."""
        return escape_glob(self.uri)

    @property
    def path(self) -> str:
        return f"{self.fs_root}/{self.key}"

    @property
    def prefix(self) -> str:
        """The prefix that turns a relative path into a full path on `fs`."""
        return self.path.rstrip("/") + "/"

    @property
    def volume(self) -> Location:
        """The root of the bucket or file system that contains this location."""
        return self._at("")

    @property
    def renames_folders(self) -> bool:
        return self.scheme not in _OBJECT_STORES

    def exists(self) -> bool:
        return self.fs.get_file_info(self.path).type != arrow_fs.FileType.NotFound

    def is_file(self) -> bool:
        return self.fs.get_file_info(self.path).is_file

    def size(self) -> int:
        return self.fs.get_file_info(self.path).size

    def names(self) -> list[str]:
        """List the entry names in a metadata folder. Use `sources.listing` for data folders."""
        selector = arrow_fs.FileSelector(self.path, allow_not_found=True)
        return sorted(entry.base_name for entry in self.fs.get_file_info(selector))

    def make_folder(self) -> None:
        self.fs.create_dir(self.path)

    def read_text(self) -> str:
        with self.fs.open_input_stream(self.path, compression=None) as stream:
            return stream.read().decode()

    def write_text(self, text: str) -> None:
        self.fs.create_dir(self.path.rpartition("/")[0])
        with self.fs.open_output_stream(self.path, compression=None) as stream:
            stream.write(text.encode())

    def move_to(self, destination: Location) -> None:
        self.fs.move(self.path, destination.path)


def _normalize_key(key: str) -> str:
    return "/".join(part for part in key.split("/") if part)
