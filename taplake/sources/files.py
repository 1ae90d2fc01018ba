"""File system operations that Spark's readers and writers do not provide.

Folders with one entry per day are listed on the driver. Anything that scales with data volume, such as
page files, is written and listed on the executors.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Row, SparkSession

from taplake.runtime import create_small_df
from taplake.schema import BOOLEAN, LONG, TEXT, columns

# File streams skip files much older than the newest one. This high limit ensures late-arriving files are still read.
MAX_FILE_AGE = "36500d"

_LISTING_SCHEMA = columns(path=TEXT, is_folder=BOOLEAN, size=LONG)


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_hadoop_path(spark: SparkSession, uri: str):
    path = _get_hadoop_class(spark, "fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    fs, path = _resolve_hadoop_path(spark, uri)
    return fs.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match the glob `pattern`."""
    fs, path = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    matches = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(fs.globStatus(path))
    return [path.toString() for path in matches or ()]


def is_file(spark: SparkSession, uri: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, uri)
    return fs.isFile(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def make_folders(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    (fs, parent), path_class = _resolve_hadoop_path(spark, root), _get_hadoop_class(
        spark, "fs.Path"
    )
    for name in names:
        if not fs.mkdirs(path_class(parent, name)):
            raise OSError(f"cannot make the folder {root}/{name}")


def _resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path for use on executors."""
    scheme, remainder = uri.split(":", 1)
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, safe='/:@')}"
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `text` verbatim as UTF-8 to its `path` under `root`.

    Each file is written to a temporary path and then renamed, so readers never see a partial file
    and task retries are idempotent. No other files are modified.
    """
    root = qualify_path(files_df.sparkSession, root)

    def write_partition(rows: Iterable[Row]) -> None:
        fs, base_path = _resolve_arrow_path(root)
        created_folders = set()
        for path, text in rows:
            folder, name = posixpath.split(f"{base_path}/{path}")
            if folder not in created_folders:
                fs.create_dir(folder)
                created_folders.add(folder)
            temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            fs.move(temp_path, f"{folder}/{name}")

    files_df.select("path", "text").foreachPartition(write_partition)


def list_files(
    spark: SparkSession, root: str, folders: Iterable[str], depth: int
) -> DataFrame:
    """Return the `path` (relative to `root`) and `size` of every file in `folders`, up to `depth` levels deep.

    Unlike Spark's file readers, this includes empty files. Folders at each level are listed in parallel.
    """
    root = qualify_path(spark, root)

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_arrow_path(root)
        for batch in batches:
            yield batch.filter(compute.invert(batch["is_folder"]))
            for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
                children = [
                    {
                        "path": f"{folder}/{info.base_name}",
                        "is_folder": not info.is_file,
                        "size": info.size,
                    }
                    for info in fs.get_file_info(
                        arrow_fs.FileSelector(f"{base_path}/{folder}")
                    )
                ]
                yield pa.RecordBatch.from_pylist(children, batch.schema)

    entries_df = create_small_df(
        spark, [(folder, True, 0) for folder in folders], _LISTING_SCHEMA
    )
    for _ in range(depth):
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        ).mapInArrow(expand_folders, _LISTING_SCHEMA)
    return entries_df.filter("NOT is_folder").select("path", "size")


def encode_folder_name(value: str) -> str:
    """Encode a string as a unique, path-safe folder name that Spark's readers do not treat as hidden."""
    return "".join(
        char if char.isascii() and char.isalnum() else f"-{ord(char):x}-"
        for char in value
    )
