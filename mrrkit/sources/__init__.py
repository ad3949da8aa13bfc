"""Raw table schemas, readers and result sinks."""

from mrrkit.sources.raw import RawTables, read_source, source_path
from mrrkit.sources.schemas import FRESHNESS_TABLES, RAW_SCHEMAS, RAW_TABLES
from mrrkit.sources.sinks import (
    cut_lineage,
    default_output_root,
    publish_table,
    publish_view,
    shared_folder,
)

__all__ = [
    "FRESHNESS_TABLES",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "RawTables",
    "cut_lineage",
    "default_output_root",
    "publish_table",
    "publish_view",
    "read_source",
    "shared_folder",
    "source_path",
]
