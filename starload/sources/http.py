"""Entity documents over HTTP, fetched on the executors.

``HttpJsonDataSource`` is a Python data source whose input partitions are short
lists of URLs, so documents are fetched in parallel by the workers, each request with
a timeout. An error status, a timeout or a network error fails the task and
the job, naming the URL. ``read_http_json`` then checks every document is a
``{"data": [...]}`` envelope (failing with the URLs that are not) and turns
the records into typed rows with normalised names. The fetched documents
are stored once, so every later step reads the same bytes and no
request is repeated. A document may have up to 128 MB; larger ones are landed
with ``sources.responses`` and read with ``sources.documents``.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from starload.session import stored
from starload.sources.landing import SnapshotError, infer_schema, parse_envelopes, typed_columns


# So many requests are made by one task at most; a task for each would cost more than a small document.
URLS_PER_TASK = 16


class UrlPartition(InputPartition):
    def __init__(self, urls: list[str]):
        super().__init__(urls)
        self.urls = urls


class HttpJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "60"))
        self.per_task = int(options.get("urlspertask", "1"))

    def partitions(self):
        return [UrlPartition(self.urls[k : k + self.per_task]) for k in range(0, len(self.urls), self.per_task)]

    def read(self, partition):
        import pyarrow as pa

        for url in partition.urls:  # a batch each, as documents may be large
            yield pa.RecordBatch.from_pydict({"url": [url], "body": [self.fetch(url)]})

    def fetch(self, url: str) -> str:
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                status = getattr(resp, "status", None)
                if status is not None and status >= 400:
                    raise RuntimeError(f"{url}: HTTP status {status}")
                return resp.read().decode("utf-8")
        except Exception as err:
            raise RuntimeError(f"request failed for {url}: {err}") from err


class HttpJsonDataSource(DataSource):
    """``spark.read.format("http_json").option("urls", json_list).option("timeout", "60")``."""

    @classmethod
    def name(cls):
        return "http_json"

    def schema(self):
        return "url string, body string"

    def reader(self, schema):
        return HttpJsonReader(self.options)


def fetch_documents(spark: SparkSession, urls: list[str], timeout: float = 60.0) -> DataFrame:
    """One row per URL with its body (fetched on executors, one request per URL)."""
    # Ship this module's classes by value, so workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(HttpJsonDataSource)
    # Few URLs are spread over all cores.
    per_task = max(1, min(URLS_PER_TASK, len(urls) // (4 * spark.sparkContext.defaultParallelism)))
    reader = spark.read.format("http_json").option("urls", json.dumps(list(urls))).option("timeout", str(timeout))
    return reader.option("urlsPerTask", str(per_task)).load()


def read_http_json(
    spark: SparkSession, urls: list[str], schema: StructType | None = None, timeout: float = 60.0
) -> DataFrame:
    """Records of all fetched envelopes as rows; fails naming any URL whose document is not an envelope."""
    docs = stored(fetch_documents(spark, urls, timeout), "responses")
    parsed = parse_envelopes(docs, keep=["url"])
    bad = parsed.where(F.col("problem").isNotNull()).select("url", "problem").collect()
    if bad:
        raise SnapshotError("invalid documents: " + "; ".join(f"{r['url']} ({r['problem']})" for r in bad))
    schema = schema or infer_schema(spark, docs)
    return typed_columns(parsed.select(F.explode("data").alias("record")), schema)
