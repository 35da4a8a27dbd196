"""Sources of raw contract pages: landed files, or a live fetch spread over executors.

A page is one response of the contract search API for a (region, month)
slice at some offset: status code, body text (a JSON array of at most
``page_size`` records) and fetch time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderscope.config import Settings
from tenderscope.sources.schemas import CONTRACT_PAGES

# fetch(region_code, date_from, date_to, price_from, price_to, skip, page_size) -> (status_code, body)
# Dates are a half-open range [date_from, date_to): the slice's month.
Fetch = Callable[[int, object, object, float, float, int, int], tuple[int, str | None]]


def read_landed_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Pages landed as Parquet or JSON-lines files, read with the page schema."""
    reader = spark.read.schema(CONTRACT_PAGES)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def fetch_pages(tasks: DataFrame, fetch: Fetch, s: Settings, partitions: int | None = None) -> DataFrame:
    """Fetch the pending slices' pages on the executors with a caller-supplied client.

    Slices are spread over ``partitions`` tasks; each task pages through its
    slices from their current skip while pages come back full, stopping at the
    paging ceiling ``max_skip``. The client is asked for the slice's region,
    its month as a half-open date range and the price band. Every response
    becomes one page row, so the result feeds the same unpacking, loading and
    cursor jobs as landed pages.
    """
    from pyspark.sql import functions as F

    pending = tasks.where("status = 'pending'").select(
        "region_code", "month_start", F.add_months("month_start", 1).alias("next_month"), "current_skip"
    )
    if partitions:
        pending = pending.repartition(partitions)
    page_size, max_skip = s.page_size, s.max_skip
    low, high = float(s.band_low), float(s.band_high)

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                skip = int(row.current_skip)
                while skip < max_skip:
                    status, body = fetch(int(row.region_code), row.month_start, row.next_month, low, high, skip,
                                         page_size)
                    out.append((row.region_code, row.month_start, skip, status, body, datetime.now(timezone.utc)))
                    if status != 200 or body is None or _count(body) != page_size:
                        break
                    skip += page_size
            yield pd.DataFrame(out, columns=[f.name for f in CONTRACT_PAGES.fields])

    return pending.mapInPandas(run, CONTRACT_PAGES)


def fetch_ranges(ranges: DataFrame, fetch: Fetch, s: Settings, partitions: int | None = None) -> DataFrame:
    """Page through each of ``ranges`` with a caller-supplied client, on the executors.

    A range names region_code, month_start, date_from, date_to, price_from and
    price_to. Every response becomes a row: the range, skip, status_code, body
    and fetched_at. Paging stops at the first page that is not full and at the
    ceiling ``max_skip``, the last offset asked for.
    """
    names = ranges.columns
    schema = StructType([*ranges.schema.fields, *(f for f in CONTRACT_PAGES.fields if f.name not in names)])
    page_size, max_skip = s.page_size, s.max_skip

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                for skip in range(0, max_skip + 1, page_size):
                    status, body = fetch(int(row.region_code), row.date_from, row.date_to, row.price_from, row.price_to,
                                         skip, page_size)
                    out.append((*row, skip, status, body, datetime.now(timezone.utc)))
                    if status != 200 or body is None or _count(body) != page_size:
                        break
            yield pd.DataFrame(out, columns=schema.names)

    return (ranges.repartition(partitions) if partitions else ranges).mapInPandas(run, schema)


def _count(body: str) -> int:
    import json

    try:
        value = json.loads(body)
    except ValueError:
        return -1
    return len(value) if isinstance(value, list) else -1
