"""Download the documents listed in a table of URLs, in parallel on the executors.

Each document becomes one or more rows ``url, doc, part, content, error``: ``doc`` is the base name of the URL
path, ``content`` the text of one part (UTF-8, undecodable bytes replaced) and ``error`` NULL, or the failure
message in a row without content, so one bad URL never stops the job. Parts are numbered from 0 and end at
line breaks, so a task holds one part at a time however large its documents are. A retried task downloads its
URLs again and produces the same rows, so callers should write the result once (to a table) and read it from
there rather than re-running the fetch in every action.
"""

from __future__ import annotations

import posixpath
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, doc string, part int, content string, error string"
PART_BYTES = 16 << 20


def fetch_documents(
    urls: DataFrame,
    url: str = "url",
    partitions: int | None = None,
    timeout: float = 60.0,
    max_bytes: int | None = None,
    retries: int = 2,
    backoff: float = 1.0,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The text of every non-empty URL in parts of about ``part_bytes``, or the error.

    ``partitions`` sets the number of parallel download tasks (default: the cluster's default
    parallelism); URLs are spread over them round-robin, since a manifest read from one small file
    would otherwise be downloaded by a single task. Each URL is fetched by exactly one task; ``timeout`` bounds each request.
    A line is never cut, so a part is longer if its last line is. With ``max_bytes``, larger documents get an
    error row. Transient failures (network errors, HTTP 5xx and 429) are retried ``retries`` times with
    exponential ``backoff`` seconds, going on after the parts that are there; other failures are reported at
    once. A document whose error comes after some parts is not whole; :func:`content_lines` leaves it out.
    """
    src = urls.select(F.trim(F.col(url)).alias("url")).where(F.col("url").isNotNull() & (F.col("url") != ""))
    src = src.repartition(partitions or urls.sparkSession.sparkContext.defaultParallelism)

    # Everything the executors run is defined here, so it is shipped with the task and needs only the
    # standard library and pandas on the workers.
    def transient(exc: Exception) -> bool:
        if isinstance(exc, urllib.error.HTTPError):
            return exc.code >= 500 or exc.code == 429
        if isinstance(exc, urllib.error.URLError):
            return not isinstance(exc.reason, (FileNotFoundError, PermissionError, IsADirectoryError))
        return isinstance(exc, (TimeoutError, ConnectionError))

    def fetch_parts(url: str) -> Iterator[tuple[str | None, str | None]]:
        done = 0
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as response:
                    left = done
                    while left and (skipped := response.read(min(left, part_bytes))):
                        left -= len(skipped)
                    held = bytearray()
                    while chunk := response.read(part_bytes):
                        held += chunk
                        if max_bytes is not None and done + len(held) > max_bytes:
                            yield None, f"larger than {max_bytes} bytes"
                            return
                        end = held.rfind(b"\n", len(held) - len(chunk)) + 1
                        if end:
                            yield held[:end].decode("utf-8", errors="replace"), None
                            done += end
                            del held[:end]
                    if held or not done:
                        yield held.decode("utf-8", errors="replace"), None
                    return
            except Exception as exc:  # every failure becomes an error row
                if attempt < retries and transient(exc):
                    time.sleep(backoff * 2**attempt)
                    continue
                yield None, f"{type(exc).__name__}: {exc}"
                return

    def download(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for u in batch["url"]:
                doc = posixpath.basename(urllib.parse.urlparse(u).path)
                for part, (content, error) in enumerate(fetch_parts(u)):
                    yield pd.DataFrame([(u, doc, part, content, error)], columns=["url", "doc", "part", "content", "error"])

    return src.mapInPandas(download, FETCH_SCHEMA)


def content_lines(fetched: DataFrame) -> DataFrame:
    """Split fetched documents into the ``doc, text`` line table of a corpus, as ``read_corpus`` splits files.

    Documents with an error are left out, with any parts that came before it.
    """
    failed = fetched.where(F.col("error").isNotNull()).select("url")
    whole = fetched.where(F.col("error").isNull() & (F.col("content") != "")).join(failed, "url", "left_anti")
    body = F.regexp_replace(F.col("content"), r"\r?\n\z", "")
    return whole.select("doc", F.explode(F.split(body, r"\r?\n", -1)).alias("text"))
