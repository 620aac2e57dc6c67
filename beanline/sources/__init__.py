"""Table schemas, readers and snapshot writers."""

from beanline.sources.tables import SCHEMAS, read_member, read_table
from beanline.sources.sinks import intermediate_folder, write_intermediate, write_snapshot

__all__ = ["SCHEMAS", "read_member", "read_table", "write_snapshot", "write_intermediate", "intermediate_folder"]
