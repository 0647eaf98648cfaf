"""Relational export over JDBC: the table is created from the DataFrame schema by the first
batch (overwrite) and filled by appending the remaining batches; rows go in JDBC batches from
every task in parallel. Rerunning the whole export gives the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_batches(
    batches: list[DataFrame],
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batchsize: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Replace ``table`` with the first frame, then append the others (e.g. one frame per month)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    for i, frame in enumerate(batches):
        mode = "overwrite" if i == 0 else "append"
        frame.coalesce(num_partitions).write.jdbc(url, table, mode=mode, properties=props)
