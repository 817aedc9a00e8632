"""Sources and sinks: typed CSV reads, the partitioned summary store, scratch folders."""

from cargotally.sources.csv_lines import parse_csv_lines, read_delivery_csv
from cargotally.sources.store import (
    distinct_partitions,
    plain_layout_folders,
    read_plain_layout,
    read_store,
    write_partitions,
    write_plain_layout,
)
from cargotally.sources.workspace import checkpoint_root, new_work_dir

__all__ = [
    "checkpoint_root",
    "distinct_partitions",
    "new_work_dir",
    "parse_csv_lines",
    "plain_layout_folders",
    "read_delivery_csv",
    "read_plain_layout",
    "read_store",
    "write_partitions",
    "write_plain_layout",
]
