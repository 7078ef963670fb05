"""Reading and writing the tables: history, manifest, staged exports and derived tables."""

from snapdiff.sources.storage import path_exists, shared_root, workspace
from snapdiff.sources.tables import (
    read_exports,
    read_history,
    read_manifest,
    table_path,
)

__all__ = [
    "path_exists",
    "read_exports",
    "read_history",
    "read_manifest",
    "shared_root",
    "table_path",
    "workspace",
]
