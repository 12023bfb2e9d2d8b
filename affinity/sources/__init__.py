"""Table binding, schema checks, sinks, streams and scratch space."""

from affinity.sources.schema import (
    UsageSchemaError,
    require_usage_schema,
    usage_schema_check,
    usage_schema_report,
)
from affinity.sources.streams import stream_table
from affinity.sources.tables import (
    EVENT_TABLES,
    RUN_COLUMNS,
    bind_events,
    bind_installs,
    bind_offers,
    bind_usage,
    read_events,
    read_table,
    read_usage,
    table_path,
    usage_before,
)
from affinity.sources.workspace import checkpoint_root, materialize, new_work_dir, unique_name

__all__ = [
    "EVENT_TABLES",
    "RUN_COLUMNS",
    "UsageSchemaError",
    "bind_events",
    "bind_installs",
    "bind_offers",
    "bind_usage",
    "checkpoint_root",
    "materialize",
    "new_work_dir",
    "read_events",
    "read_table",
    "read_usage",
    "require_usage_schema",
    "stream_table",
    "table_path",
    "unique_name",
    "usage_before",
    "usage_schema_check",
    "usage_schema_report",
]
