"""Fetching pages over HTTP from the executors, many at a time.

Fetching has side effects and Spark repeats work on retries and on every
action, so callers save the fetched pages (see ``folio.plans.load.checkpoint_batch``)
before anything reads them. ``file://`` URLs are only followed when asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status int, html string, error string, fetched_at timestamp_ntz"


def _decode(body: bytes) -> str:
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return body.decode("iso-8859-1")


def _fetcher(timeout: float, allow_file: bool, keep: list[str]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime
        import urllib.error
        import urllib.request

        for batch in batches:
            out = []
            for url, address in zip(batch["url"], batch["_address"]):
                status, html, error = None, None, None
                stamp = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                if address.startswith("file:") and not allow_file:
                    error = "file URLs are not fetched"
                else:
                    try:
                        with urllib.request.urlopen(address, timeout=timeout) as reply:
                            status = getattr(reply, "status", 200) or 200
                            html = _decode(reply.read())
                    except urllib.error.HTTPError as err:
                        status, error = err.code, f"HTTP Error {err.code}: {err.reason}"
                    except Exception as err:
                        error = f"{type(err).__name__}: {err}"
                out.append((url, status, html, error, stamp))
            fetched = pd.DataFrame(out, columns=["url", "status", "html", "error", "fetched_at"])
            for c in keep:
                fetched[c] = batch[c].to_numpy()
            yield fetched

    return fetch


def fetch_pages(urls: DataFrame, parallelism: int = 8, timeout: float = 30.0, allow_file: bool = False,
                keep: list[str] | None = None) -> DataFrame:
    """One row ``(url, status, html, error, fetched_at)`` per requested URL, plus the ``keep`` columns.

    ``parallelism`` is the number of parts fetched at once, which caps the
    number of concurrent requests. An ``address`` column, if ``urls`` has one, names
    where each URL is requested instead, such as at a mirror.
    """
    keep = list(keep or [])
    extra = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema.fields if f.name in keep)
    schema = FETCH_SCHEMA + (f", {extra}" if extra else "")
    parts = urls.select(
        F.col("url").cast("string"), F.col("address" if "address" in urls.columns else "url").cast("string").alias("_address"), *keep
    ).repartition(parallelism)
    return parts.mapInPandas(_fetcher(timeout, allow_file, keep), schema)


def crawl_listing_live(spark, template: str, save_to: str, max_pages: int | None = None, wave: int = 16,
                       parallelism: int = 8, timeout: float = 30.0, allow_file: bool = False):
    """Read a paginated listing from the network: pages 1, 2, ... until the first page that fails.

    Pages are fetched in waves of ``wave`` numbers at once; each wave is saved
    under ``save_to`` before it is read, so a retried task never fetches twice
    for the same answer. Only each wave's first failed page number reaches the
    driver. Returns ``(pages, stop_page, stop_error)``, where ``pages`` holds
    ``page_no, url, status, html, error, fetched_at`` for the pages before the
    stop page; pages without tiles do not stop the crawl.
    """
    first, wave_no, stop, stop_error = 1, 0, None, None
    while stop is None:
        last = first + wave - 1 if max_pages is None else min(first + wave - 1, max_pages)
        if last < first:
            stop = first
            break
        numbers = spark.range(first, last + 1).select(
            F.col("id").alias("page_no"),
            F.replace(F.lit(template), F.lit("%d"), F.col("id").cast("string")).alias("url"),
        )
        path = f"{save_to}/wave={wave_no}"
        fetch_pages(numbers, parallelism, timeout, allow_file, keep=["page_no"]).write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
        failed = saved.filter(F.col("html").isNull()).orderBy("page_no").select("page_no", "error").take(1)
        if failed:
            stop, stop_error = failed[0]["page_no"], failed[0]["error"]
        elif max_pages is not None and last >= max_pages:
            stop = max_pages + 1
        else:
            first, wave_no = last + 1, wave_no + 1
    pages = spark.read.parquet(save_to).filter(F.col("page_no") < F.lit(stop)).drop("wave")
    return pages.select("page_no", "url", "status", "html", "error", "fetched_at"), stop, stop_error
