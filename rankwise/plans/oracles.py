"""Reference SQL (DuckDB dialect) by query name, for queries whose result plain SQL can state."""

from __future__ import annotations

from rankwise.plans.reference_sql import NEGATIVE_CONTENT_ALERTS_SQL, ORACLES
from rankwise.sources.snapshots import ROW_COUNTS_SQL

ORACLE_SQL: dict[str, str] = {
    **ORACLES,
    "negative_content_alerts": NEGATIVE_CONTENT_ALERTS_SQL,
    "warehouse_ingest_snapshot": ROW_COUNTS_SQL,
}
