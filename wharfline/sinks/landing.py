"""Write individually named files to a landing zone directly from Spark tasks.

Spark's writers generate their own file names and use one schema for all files, so they cannot
save a download unchanged or produce one CSV per document.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wharfline.storage import arrow_uri, create_marker, list_names

# The longest file name that common file systems accept.
MAX_NAME_BYTES = 255

_UNSAFE_CHARS_PATTERN = re.compile(r"[\x00-\x1f\\:]")
_RUN_NAME_PATTERN = re.compile(r"run-(\d+)(\.published)?")


class LandedFile(NamedTuple):
    """Metadata for a fully written file. `path` is relative to the landing folder.

    `renamed` is true if the file name had to be sanitized for the file system.
    """

    path: str
    size: int
    sha256: str
    renamed: bool


class Landing:
    """A shared folder to which tasks write complete files.

    Files are stored as ``<prefix><shard>/<source hash>/<name>``, which prevents name collisions and
    path traversal and makes retries idempotent. Each file is staged in the sibling folder
    ``<folder>.partial`` and then moved, so readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "") -> None:
        self._uri = arrow_uri(spark, folder)
        self._prefix = prefix

    def put(self, source_id: str, name: str, chunks: Iterable[bytes]) -> LandedFile:
        """Write one file. `source_id` is any string that identifies it, such as its URL."""
        filesystem, root = self._connection
        source_hash = hashlib.sha256(source_id.encode()).hexdigest()
        target_folder = f"{self._prefix}{source_hash[:2]}/{source_hash[2:32]}"
        temp_path = f"{root}.partial/{uuid.uuid4().hex}"
        checksum, size = hashlib.sha256(), 0
        path = f"{target_folder}/{sanitize_filename(name)}"
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
                    checksum.update(chunk)
                    size += len(chunk)
        except Exception:
            # Delete only the uniquely named temporary file created by this call.
            filesystem.delete_file(temp_path)
            raise
        filesystem.create_dir(f"{root}/{target_folder}")
        filesystem.move(temp_path, f"{root}/{path}")
        return LandedFile(
            path,
            size,
            checksum.hexdigest(),
            sanitize_filename(name) != name.rpartition("/")[2],
        )

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        filesystem, root = FileSystem.from_uri(self._uri)
        filesystem.create_dir(f"{root}.partial")
        return filesystem, root


@contextmanager
def landing_run(spark: SparkSession, folder: str) -> Iterator[Landing]:
    """Yield a `Landing` in a new ``run-<n>`` folder and publish it if the block succeeds.

    A published run supersedes earlier ones, so the folder from `get_published_folder` has no stale
    files from missing or corrupt sources. An interrupted run leaves the published output
    unchanged, and the caller's files are never deleted.
    """
    run_matches = filter(
        None, map(_RUN_NAME_PATTERN.fullmatch, list_names(spark, folder))
    )
    run_name = f"run-{max((int(match[1]) for match in run_matches), default=0) + 1}"
    yield Landing(spark, folder, f"{run_name}/")
    create_marker(spark, f"{folder}/{run_name}.published")


def get_published_folder(spark: SparkSession, folder: str) -> str:
    """Return the latest published run's folder, which does not exist if that run wrote no files."""
    run_matches = filter(
        None, map(_RUN_NAME_PATTERN.fullmatch, list_names(spark, folder))
    )
    published_ids = [int(match[1]) for match in run_matches if match[2]]
    if not published_ids:
        raise FileNotFoundError(f"no run has been published in {folder}")
    return f"{folder}/run-{max(published_ids)}"


def sanitize_filename(name: str) -> str:
    """Convert the last component of an untrusted path into a safe file name.

    Names longer than `MAX_NAME_BYTES` are truncated in the middle.
    """
    basename = _UNSAFE_CHARS_PATTERN.sub("_", name.rpartition("/")[2])
    if len(encoded := basename.encode()) > MAX_NAME_BYTES:
        half = MAX_NAME_BYTES // 2
        basename = (encoded[:half] + b"~" + encoded[-half:]).decode(errors="ignore")
    return basename if basename.strip(".") else "unnamed"
