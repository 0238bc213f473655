"""Readers and writers: Parquet, CSV, catalog tables, message topics and alert outboxes."""

from prepflow.sources.readers import (
    read_catalog_table,
    read_csv_headerless,
    read_csv_named,
    read_parquet,
    read_table,
    register_catalog_tables,
    spread_small_input,
)
from prepflow.sources.sinks import (
    publish_to_topic,
    write_csv,
    write_outbox_batch,
    write_parquet,
)

__all__ = [
    "publish_to_topic",
    "read_catalog_table",
    "read_csv_headerless",
    "read_csv_named",
    "read_parquet",
    "read_table",
    "register_catalog_tables",
    "spread_small_input",
    "write_csv",
    "write_outbox_batch",
    "write_parquet",
]
