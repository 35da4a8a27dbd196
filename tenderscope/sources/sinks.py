"""Report and log sinks.

Reports replace the previous version as a headed CSV. Run-scoped sinks (the
alert log and the chat outbox) are partitioned by run id, and a run writes its
own partition folder, so repeating it replaces its rows, also with none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(report: DataFrame, path: str, headers: dict[str, str] | None = None) -> str:
    """Replace the report at ``path`` with one headed CSV file."""
    out = report
    if headers:
        out = report.select(*[F.col(c).alias(headers.get(c, c)) for c in report.columns])
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_run_partition(rows: DataFrame, path: str, run_id: str) -> str:
    """Write ``rows`` as the ``run_id`` partition of a Parquet log, replacing it on replay."""
    rows.write.mode("overwrite").parquet(f"{path}/run_id={run_id}")
    return path
