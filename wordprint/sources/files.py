"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores, where a new object is visible only once complete and a rename is a copy.
_OBJECT_STORE_SCHEMES = {"cos", "gs", "oss", "s3", "s3a", "s3n"}
_SMALL_FILE_BYTES = 2**20


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a literal path or glob pattern matches any existing path."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small file's content, so readers see either the old or the new text.

    Except on object stores, the text is written to a temporary file and then renamed. A crash
    before the rename leaves that hidden file behind, which is harmless.
    """
    file_system, target = resolve_path(spark, path)
    uri = file_system.makeQualified(target).toUri()
    temp_name = f"_{target.getName()}.{uuid4().hex}"
    if uri.getScheme() == "file":
        _atomic_replace_local(Path(uri.getPath()), temp_name, text)
    elif uri.getScheme() in _OBJECT_STORE_SCHEMES:
        _write_hadoop_file(file_system, target, text)
    else:
        _, temp_path = resolve_path(
            spark, f"{target.getParent().toString()}/{temp_name}"
        )
        _write_hadoop_file(file_system, temp_path, text)
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(uri, file_system.getConf())
        file_context.rename(temp_path, target, rename_options)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    (file_system, source), (_, target) = resolve_path(spark, path), resolve_path(
        spark, new_path
    )
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return a small file's content, or None if the file does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return read_head_bytes(spark, path, _SMALL_FILE_BYTES).decode()


def read_head_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Return up to ``n_bytes`` from the start of a file's uncompressed content."""
    file_system, hadoop_path = resolve_path(spark, path)
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def _write_hadoop_file(file_system, hadoop_path, text: str) -> None:
    stream = file_system.create(hadoop_path)
    # Leave the stream open if the write fails, since closing it would commit a partial object.
    stream.write(text.encode())
    stream.close()


def _atomic_replace_local(target: Path, temp_name: str, text: str) -> None:
    """Atomically replace a local file without using the Hadoop API.

    Hadoop would delete the old file first and replace its checksum file in a separate step.
    """
    temp_path = target.with_name(temp_name)
    checksum_path = target.with_name(f".{target.name}.crc")
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(text.encode())
    if checksum_path.exists():
        # Hadoop ignores an empty checksum file.
        checksum_path.write_bytes(b"")
    temp_path.replace(target)
