"""DuckDB SQL equivalent of the ``updates`` jobs. Reads ``merged_bills``, the output of ``ledger_upsert``."""

from duebook.plans.ledger_sql import UNIFIED_LEDGER_SQL
from duebook.plans.registry_sql import MERGED_REGISTRY_SQL

UPDATED_LEDGER_SQL = f"""
WITH merged_registry AS ({MERGED_REGISTRY_SQL}), rebuilt AS (
    WITH master_ledger AS (FROM merged_bills), risk_registry AS (FROM merged_registry) {UNIFIED_LEDGER_SQL}
)
SELECT rebuilt.* EXCLUDE (source_file), source_file, last_update_id
FROM rebuilt LEFT JOIN merged_registry USING (debtor_id)
"""
