"""Versions of stored tables, each of which appears whole or not at all.

A version is a small JSON file that names the data files it consists of.  Data files are
written first, to new folders, and never change.  The version file then gets its
final name in one rename, so readers see the old version or the new one, and a job that
breaks off before that leaves the old one in place.  One job at a time may write to a
path.  Data files that no version names any more stay until someone deletes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

FOLDER = "_versions"


def _open(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as that system's own object."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _open(spark, path)
    return files.exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder; none if it does not exist."""
    files, place = _open(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    files, place = _open(spark, path)
    return files.getContentSummary(place).getLength()


def latest_version(spark: SparkSession, path: str) -> dict:
    """The content of the newest version, with its ``version`` number; empty before the first commit."""
    names = [n for n in folder_names(spark, f"{path}/{FOLDER}") if n.endswith(".json")]
    if not names:
        return {}
    files, place = _open(spark, f"{path}/{FOLDER}/{names[-1]}")
    stream = files.open(place)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text) | {"version": int(names[-1][: -len(".json")])}


def commit_version(spark: SparkSession, path: str, content: dict, after: dict) -> None:
    """Make ``content`` the version that follows ``after``; fail if another job has committed since."""
    number = after.get("version", 0) + 1
    files, draft = _open(spark, f"{path}/{FOLDER}/.{uuid.uuid4().hex}")
    _, final = _open(spark, f"{path}/{FOLDER}/{number:012d}.json")
    stream = files.create(draft)
    try:
        stream.write(bytearray(json.dumps({k: v for k, v in content.items() if k != "version"}).encode()))
    finally:
        stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another job has written version {number} of {path}")
