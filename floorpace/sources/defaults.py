"""Declared column defaults for rows entered without every column.

A column missing from the incoming DataFrame takes its table's default; a
column present with an explicit NULL keeps the NULL, as a database insert
that names the column would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorpace import schemas

# Defaults of the master and bonus tables, by table and column.
DEFAULTS = {
    "workers": {"factor": "1.00", "legacy_active": True, "status": "activo"},
    "work_schedule": {"efficiency": "0.85"},
    "staff": {"share": "0", "active": True},
    "evaluations": {"attainment": "1.00", "discount": "0", "gift_eligible": True,
                    "pool_applied": "0", "gift_applied": "0"},
    "pools": {"billed_pallets": 0, "pallet_rate": "0", "pool": "0"},
}

SCHEMAS = {
    "workers": schemas.WORKERS,
    "work_schedule": schemas.SCHEDULE,
    "staff": schemas.STAFF,
    "evaluations": schemas.EVALUATIONS,
    "pools": schemas.POOLS,
}


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """All columns of ``table`` in order: given ones cast, omitted ones defaulted."""
    schema, defaults = SCHEMAS[table], DEFAULTS[table]
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
