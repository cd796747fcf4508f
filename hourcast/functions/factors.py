"""Declared factors: fixed, ordered levels with labels and stable indexes.

Levels are declared, never learned from the data, so an index does not move
when a level happens to be absent, and a value outside the declared set maps
to NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the weekday levels 1-7 (Sunday is 1).
WEEKDAY_LABELS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


@dataclass(frozen=True)
class Factor:
    """A categorical column with declared raw values, in level order."""

    column: str
    values: tuple
    labels: tuple

    def _position(self, col: Column | None = None) -> Column:
        c = F.col(self.column) if col is None else col
        return F.array_position(F.array(*[F.lit(v) for v in self.values]), c)

    def index(self, col: Column | None = None) -> Column:
        """0-based level index, NULL for NULL or undeclared values."""
        pos = self._position(col)
        return F.when(pos > 0, (pos - 1).cast("int"))

    def label(self, col: Column | None = None) -> Column:
        """Level label, NULL for NULL or undeclared values."""
        pos = self._position(col)
        return F.when(pos > 0, F.element_at(F.array(*[F.lit(v) for v in self.labels]), pos.cast("int")))

    def ml_metadata(self, name: str) -> dict:
        """Spark ML nominal-attribute metadata, so tree learners split on levels."""
        return {"ml_attr": {"type": "nominal", "name": name, "vals": list(self.labels)}}


HOUR_FACTOR = Factor("target_pickup_hour", tuple(range(24)), tuple(str(h) for h in range(24)))
DW_FACTOR = Factor("target_pickup_dw", tuple(range(1, 8)), WEEKDAY_LABELS)
FACTORS = (HOUR_FACTOR, DW_FACTOR)
