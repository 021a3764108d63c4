"""Fault injection for recovery drills: tables and databases that fail just before commit."""

from martwright.sources.catalog import Database
from martwright.sources.table import CommitMarker, Table


class SimulatedFailure(RuntimeError):
    """A failure injected by a recovery drill."""


class InterruptedTable(Table):
    """A table that fails after writing its data files but before committing them."""

    def __init__(self, table: Table):
        super().__init__(table.spark, table.path, table.schema, table.layout)

    def _publish(self, folders: list[str], commit_marker: CommitMarker) -> Table:
        raise SimulatedFailure(f"stopped while changing {self.path}")


class InterruptedDatabase(Database):
    """A database whose table builds fail just before commit."""

    def _stored(self, table: str) -> Table:
        return InterruptedTable(super()._stored(table))
