"""Table readers and writers: Parquet inputs, CSV export and import."""

from stackwork.sources.tables import (
    checkpoint_root,
    materialize,
    read_table,
    scratch_path,
    table_path,
)

__all__ = ["checkpoint_root", "materialize", "read_table", "scratch_path", "table_path"]
