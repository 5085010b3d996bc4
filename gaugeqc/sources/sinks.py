"""Table writes that take effect in one step.

A table is a folder of versions. Each write adds one beside the others, and then a small file,
`_partitions`, which names the folder of every partition of the table as it now is: those just
written and, after an update, those of earlier versions that stay. That file puts the version in
force, so a write that fails or is stopped leaves the table as it was, and a reader needs one
folder listing and one small file, however many updates came before.

Folders that no reader needs any more are never deleted here: replaced_folders names them for
whatever cleans up the storage. Don't delete versions by age, as an old one may hold partitions that
have not changed since.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from gaugeqc.session import join_path

_PARTITIONS = "_partitions"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none when there is no such folder."""
    folder, files = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in _children(spark, path) if name.startswith("version=")]


def _partitions(spark: SparkSession, path: str, version: str) -> dict[str, str] | None:
    """The version that holds each partition, as of this version; None when its write did not finish."""
    file, files = _file_system(spark, join_path(path, version, _PARTITIONS))
    if not files.exists(file):
        return None
    stream = files.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _put_in_force(spark: SparkSession, path: str, version: str, partitions: dict[str, str]) -> None:
    draft, files = _file_system(spark, join_path(path, version, f"{_PARTITIONS}.draft"))
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(partitions).encode()))
    stream.close()
    files.rename(draft, _file_system(spark, join_path(path, version, _PARTITIONS))[0])


def _current(spark: SparkSession, path: str, versions: list[str]) -> dict[str, str] | None:
    return next((found for v in reversed(versions) if (found := _partitions(spark, path, v)) is not None), None)


def read_versions(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at path as its latest finished write left it; None when it never had a row to write."""
    partitions = _current(spark, path, _versions(spark, path))
    if not partitions:
        return None
    reader = spark.read.option("basePath", path)
    folders = [join_path(path, version, *[name] * bool(name)) for name, version in partitions.items()]
    return (reader.schema(schema) if schema else reader).parquet(*folders).drop("version")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, update: bool = False) -> DataFrame:
    """Write df as the new state of the table at path, or of the partitions it has rows in; returns the table."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    version = f"version={max((int(name[8:16]) for name in versions), default=0) + 1:08d}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(join_path(path, version))
    written = {name: version for name in _children(spark, join_path(path, version)) if "=" in name}
    if update:
        written = (_current(spark, path, versions) or {}) | written
    _put_in_force(spark, path, version, written if written or update else {"": version})
    return read_versions(spark, path)


def replaced_folders(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Folders of the table at path that none of its latest keep finished versions needs, safe to delete.

    Readers that started before those versions may still use them. A write that is still running
    is left alone; one that was stopped counts as replaced once a later one has finished.
    """
    versions, needed, finished = _versions(spark, path), set(), []
    for version in reversed(versions):
        partitions = _partitions(spark, path, version) if len(finished) < keep else None
        if partitions is not None:
            finished.append(version)
            needed |= {(v, name) for name, v in partitions.items()}
    replaced = []
    for version in versions:
        if not finished or version >= finished[-1]:
            break
        names = [name for name in _children(spark, join_path(path, version)) if "=" in name]
        if any(v == version for v, _ in needed):
            replaced += [join_path(path, version, name) for name in names if (version, name) not in needed and (version, "") not in needed]
        else:
            replaced.append(join_path(path, version))
    return replaced
