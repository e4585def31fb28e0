"""List and read raw files on executors.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot. Those
files must still be ingested, and an empty one indicates a failed download that has to be reported, so
this module uses Arrow's file system API instead.
"""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

FILE_LISTING_SCHEMA = "folder STRING, market_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, size BIGINT"


def entries(folder: str) -> list[fs.FileInfo]:
    """List a folder's files and subfolders non-recursively."""
    file_system, path = _resolve_arrow_path(folder)
    return file_system.get_file_info(fs.FileSelector(path))


def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the regular files in each market's ``folder`` as batches matching ``FILE_LISTING_SCHEMA``."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if files := [entry for entry in entries(row["folder"]) if entry.is_file]:
            yield pa.record_batch(
                {
                    "folder": [row["folder"]] * len(files),
                    "market_id": [row["market_id"]] * len(files),
                    "file_name": [file.base_name for file in files],
                    "landed_at": pa.array(
                        [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
                    ),
                    "size": [file.size for file in files],
                }
            )


def read_contents(folders: pa.Array, names: pa.Array) -> pa.Array:
    """Read the raw bytes of each named file."""
    resolved_folders = {
        folder: _resolve_arrow_path(folder) for folder in folders.unique().to_pylist()
    }

    def read_file(folder: str, name: str) -> bytes:
        file_system, path = resolved_folders[folder]
        with file_system.open_input_file(f"{path}/{name}") as file:
            return file.read()

    return pa.array(map(read_file, folders.to_pylist(), names.to_pylist()), pa.binary())


def _resolve_arrow_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path for Arrow, which requires percent-encoding and ``s3`` instead of ``s3a`` or ``s3n``."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", folder), safe="/:@"))
