"""Write rows as files with given names and bytes, all of them or none."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@dataclass
class _Written(WriterCommitMessage):
    files: int


class _FolderWriter(DataSourceWriter):
    """Tasks write into a folder beside the target, which gets its name when all have finished."""

    def __init__(self, target: str):
        self.target, self.staging = target, f"{target}.part-{uuid.uuid4().hex}"

    def write(self, rows: Iterator) -> _Written:
        files, folder = _locate(self.staging)
        files.create_dir(folder)
        count = 0
        for name, content in rows:
            if not name or "/" in name or name in (".", ".."):
                raise ValueError(f"not a file name: {name!r}")
            # Under another name first: a task that runs twice replaces whole files by equal ones.
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                out.write(content or b"")
            files.move(unfinished, f"{folder}/{name}")
            count += 1
        return _Written(count)

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = _locate(self.staging)
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        names = sum(not info.base_name.startswith(".") for info in found)
        if names != sum(m.files for m in messages if m):
            raise ValueError("two rows have the same file name")
        files.create_dir(folder)
        files.move(folder, _locate(self.target)[1])

    def abort(self, messages: list[_Written | None]) -> None:
        files, folder = _locate(self.staging)
        if files.get_file_info(folder).type == fs.FileType.Directory:
            files.delete_dir(folder)


class NamedFiles(DataSource):
    """The format ``named_files``, for writing only."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _FolderWriter(self.options["path"].rstrip("/"))


def write_named_files(df: DataFrame, name: Column, content: Column, path: str) -> None:
    """Write one file per row into the new folder ``path``; a null content gives an empty file.

    The folder appears when all files are complete.  If two rows have one name, or a name isn't that of a file, nothing is
    written.  ``path`` is a local path or a URI that Arrow's file systems know.
    """
    files, folder = _locate(path)
    if files.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    df.sparkSession.dataSource.register(NamedFiles)
    df.select(name.cast("string").alias("name"), content.cast("binary").alias("content")) \
        .write.format("named_files").mode("append").save(path)
