"""DuckDB reference queries for the streaming registry and baselines. Their final results match the batch jobs."""

from growthwatch.plans.history_sql import SNAPSHOT_BASELINES
from growthwatch.plans.registry_sql import REGISTRY_SYNC

STREAM_REGISTRY_SYNC = REGISTRY_SYNC

STREAM_SNAPSHOT_BASELINES = (
    f"SELECT * EXCLUDE (metric) FROM ({SNAPSHOT_BASELINES}) WHERE metric = 'sales'"
)
