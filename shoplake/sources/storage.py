"""File-system calls through Hadoop's FileSystem API, so paths may be on any store Spark reads."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding anything besides hidden files."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def table_files(spark: SparkSession, data_dir: str, table: str) -> dict[str, str | None]:
    """Where a stream finds a table's files: in the table's own folder, or as one file of ``data_dir``."""
    fs, p = _fs_and_path(spark, f"{data_dir}/{table}.parquet")
    if fs.getFileStatus(p).isDirectory():
        return {"folder": f"{data_dir}/{table}.parquet", "file_glob": None}
    return {"folder": data_dir, "file_glob": f"{table}.parquet"}


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder to ``dst``, which may be absent or an empty folder; anything else there is an error."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    sc = spark.sparkContext
    option = sc._jvm.org.apache.hadoop.fs.Options.Rename
    options = sc._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE  # which replaces no folder that holds anything
    sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(s, d, options)


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file; False when ``path`` exists already, so of several writers one succeeds."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p.getParent())
    try:
        out = fs.create(p, False)
    except Py4JJavaError as e:
        if fs.exists(p):
            return False
        raise e
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
