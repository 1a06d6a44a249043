"""File-system operations through Hadoop's FileSystem API, so the same code works on local disk,
HDFS or an object store. Only metadata and single small reads pass through the Spark driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path this library created in the same run."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs = _fs(spark, src)
    if not fs.rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, size) of the visible data files directly under ``folder``."""
    fs = _fs(spark, folder)
    out = []
    for status in fs.listStatus(_path(spark, folder)):
        if not status.isFile():
            continue
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if suffix and not name.endswith(suffix):
            continue
        out.append((status.getPath().toString(), int(status.getLen())))
    return out


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content (used for stored schemas); None when it is missing."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it atomically where the file system allows (write, then move)."""
    fs = _fs(spark, path)
    tmp = _path(spark, path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = _path(spark, path)
    if fs.exists(target):
        fs.delete(target, False)
    fs.rename(tmp, target)
