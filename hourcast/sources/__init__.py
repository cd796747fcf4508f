"""Input schemas, readers and the versioned table store."""

from hourcast.sources.schemas import (
    FORECAST_SCHEMA,
    OBJECT_REQUEST_SCHEMA,
    OBJECT_STORE_SCHEMA,
    REGISTRY_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from hourcast.sources.store import TableStore
from hourcast.sources.tables import (
    read_declared,
    read_trips,
)

__all__ = [
    "FORECAST_SCHEMA",
    "OBJECT_REQUEST_SCHEMA",
    "OBJECT_STORE_SCHEMA",
    "REGISTRY_SCHEMA",
    "TRIP_SCHEMA",
    "ZONE_SCHEMA",
    "TableStore",
    "read_declared",
    "read_trips",
]
