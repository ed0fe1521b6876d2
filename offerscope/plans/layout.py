"""Output paths and table names for the batch jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseLayout:
    """Folder layout under a warehouse root, and the database for its catalog tables.

    Table names are fixed, so warehouses that share a catalog each need their own database.
    """

    root: str
    database: str | None = None

    @property
    def raw_snapshot(self) -> str:
        return f"{self.root}/raw"

    @property
    def clean_snapshot(self) -> str:
        return f"{self.root}/clean"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def table_folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name
