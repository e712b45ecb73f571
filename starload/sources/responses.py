"""Landing the responses of a source's HTTP interface as they are.

``HttpFilesDataSource`` is a sink: each row is an address and the file that its
response becomes. The executors request every address once and stream the body into a
hidden file, without parsing it or holding it in memory. When all addresses were
tried, the commit gives the complete files their names, which makes them visible to
loads, and then fails the job if an entity had a failed address. A failed request
leaves no file; what a lost executor leaves stays hidden.

Files are written through Arrow's file systems: local and network folders, HDFS, S3,
Google Cloud Storage and others by the scheme of the path.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from starload.sources.landing import day_folder

BUFFER_BYTES = 1 << 20


def _file_system(path: str):
    """The Arrow file system of a path and the path within it."""
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Fetched(WriterCommitMessage):
    """Per address of one task: entity, address, hidden file, final file, and the error if it failed."""

    files: list[tuple[str, str, str, str, str | None]]


class HttpFilesWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.timeout = float(options.get("timeout", "60"))
        self.run = options["run"]

    def write(self, iterator) -> Fetched:
        import urllib.request

        done = []
        for row in iterator:
            folder, name = row["target"].rsplit("/", 1)
            system, inside = _file_system(folder)
            hidden, error = f"{inside}/.{name}.{self.run}.{uuid.uuid4().hex}", None
            system.create_dir(inside, recursive=True)
            try:
                with urllib.request.urlopen(row["address"], timeout=self.timeout) as response:
                    if (getattr(response, "status", None) or 200) >= 400:
                        raise RuntimeError(f"HTTP status {response.status}")
                    with system.open_output_stream(hidden) as out:
                        while part := response.read(BUFFER_BYTES):
                            out.write(part)
                    if getattr(response, "length", None):
                        raise RuntimeError("the connection closed early")
            except Exception as err:  # any failure is reported for its entity once all addresses were tried
                error = str(err)
                _remove(folder, hidden)
            done.append((row["entity"], row["address"], hidden, row["target"], error))
        return Fetched(done)

    def commit(self, messages) -> None:
        failed: dict[str, list[str]] = {}
        for entity, address, hidden, target, error in (f for m in messages if m for f in m.files):
            if error is None:
                system, inside = _file_system(target)
                system.move(hidden, inside)
            else:
                failed.setdefault(entity, []).append(f"{address}: {error}")
        if failed:
            raise RuntimeError("failed entities: " + "; ".join(f"{e} ({', '.join(errors)})" for e, errors in sorted(failed.items())))

    def abort(self, messages) -> None:
        for _, _, hidden, target, error in (f for m in messages if m for f in m.files):
            if error is None:
                _remove(target.rsplit("/", 1)[0], hidden)


def _remove(folder: str, hidden: str) -> None:
    """Remove a file that this run wrote, if it is still there."""
    from pyarrow import fs

    system, _ = _file_system(folder)
    if system.get_file_info(hidden).type == fs.FileType.File:
        system.delete_file(hidden)


def _size(target: str) -> int | None:
    """Bytes of a file; None if there is none."""
    system, inside = _file_system(target)
    return system.get_file_info(inside).size


class HttpFilesDataSource(DataSource):
    """``df.write.format("http_files").option("run", id).mode("append").save()`` with rows entity, address, target."""

    @classmethod
    def name(cls):
        return "http_files"

    def schema(self):
        return "entity string, address string, target string"

    def writer(self, schema, overwrite):
        return HttpFilesWriter(self.options)


def land_responses(
    spark: SparkSession, addresses: dict[str, list[str]], root: str, run_at: dt.datetime, timeout: float = 60.0
) -> DataFrame:
    """Request every address once and land each response unparsed, in the day's folder of its entity.

    Files are named ``<entity>_<HHMMSS>_<number>.json`` for the run's time
    (UTC), as loads expect; files of earlier runs stay. After all addresses were
    tried, the job fails if an entity had a failed one, naming every such entity; what succeeded
    is kept. Returns entity, address, and path and bytes of each new file.
    """
    utc = run_at.astimezone(dt.timezone.utc) if run_at.tzinfo else run_at
    rows = [
        (entity, address, f"{day_folder(root, entity, utc.date())}/{entity}_{utc:%H%M%S}_{k:08d}.json")
        for entity, found in sorted(addresses.items())
        for k, address in enumerate(found)
    ]
    for _, _, target in rows:
        if _size(target) is not None:
            raise FileExistsError(f"{target}: the run was landed before")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(HttpFilesDataSource)
    requests = spark.createDataFrame(rows, "entity string, address string, target string")
    tasks = max(1, min(len(rows), 4 * spark.sparkContext.defaultParallelism))
    sink = requests.repartition(tasks).write.format("http_files").mode("append")
    sink.option("timeout", str(timeout)).option("run", uuid.uuid4().hex[:8]).save()
    start = len(root.rstrip("/")) + 1
    landed = [(entity, address, target[start:], _size(target)) for entity, address, target in rows]
    return spark.createDataFrame(landed, "entity string, address string, path string, bytes long")
