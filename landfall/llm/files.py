"""Read and write binary files in shared storage from Spark tasks, using Arrow filesystems.

Each task attempt writes to unique file names and emits them as rows. Spark commits only the rows of successful
attempts, and readers locate files through those rows, so orphaned files from a lost executor are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def unique_name(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing at a fully qualified path."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
