"""Plain files written by tasks, on any storage that all of them share."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names on storage: a fixed start, so that none is taken for a hidden file, and "=" for "%".
PREFIX = "file-"


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The storage of a folder given as a path or URI, and the folder's path there."""
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder.removeprefix("file:"))


def stored_name(name: str) -> str:
    return PREFIX + quote(name, safe="").replace("%", "=")


def given_name(stored: Column) -> Column:
    """The name that :func:`stored_name` was given."""
    return F.url_decode(F.replace(F.substring(stored, len(PREFIX) + 1, 1 << 20), F.lit("="), F.lit("%")))


def place_files(files: DataFrame, folder: str, name_col: str, content_col: str) -> None:
    """Write every row's text, unchanged, to a file of its own. Files appear whole or not at all,
    and one that is there already stays as it is."""

    def write(rows) -> None:
        storage, path = open_folder(folder)
        storage.create_dir(path)
        for name, content in rows:
            target = f"{path}/{stored_name(name)}"
            if storage.get_file_info(target).type == pafs.FileType.NotFound:
                hidden = f"{path}/.{stored_name(name)}"
                with storage.open_output_stream(hidden) as out:
                    out.write((content or "").encode())
                storage.move(hidden, target)

    files.select(name_col, content_col).foreachPartition(write)
