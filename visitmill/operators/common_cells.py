"""Reading many fields of a large session table, with the JSON cells that many sessions share parsed only once.

A cell describes a kind of device, a place, a campaign or a few small counters. Looking it up costs a fraction of
parsing it. Every other cell is parsed where it is read, so the result never depends on which ones are looked up.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from visitmill.fields import JSON_FIELDS
from visitmill.operators.extract import select_fields, with_fields
from visitmill.operators.frequencies import count_values
from visitmill.operators.joins import get_broadcast_budget
from visitmill.runtime import checkpoint

# Fewer rows are parsed sooner than their common cells are found.
MIN_LOOKUP_ROWS = 1_000_000
_PROBED_ROWS, _MAX_CELL_BYTES = 200_000, 2 << 10


def look_up_fields(sessions: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``select_fields``. This runs jobs, so pass sessions that are stored or cheap to compute."""
    if sessions.isStreaming or (n_rows := sessions.count()) < MIN_LOOKUP_ROWS:
        return select_fields(sessions, *columns)
    leaves_of = defaultdict(list)
    for column in columns:
        if column in JSON_FIELDS and JSON_FIELDS[column].cell not in columns:
            leaves_of[JSON_FIELDS[column].cell].append(column)
    common = (
        _find_frequent_cells(sessions, list(leaves_of), n_rows) if leaves_of else None
    )
    for cell, leaves in leaves_of.items():
        cells = common.filter(col("field") == cell).select(
            col("value_text").alias(cell)
        )
        known = with_fields(cells, *leaves).select(
            cell, struct(*leaves).alias(f"_known_{cell}")
        )
        sessions = sessions.join(broadcast(known), cell, "left")
    unknown = {
        cell: expr(f"IF(_known_{cell} IS NULL, {cell}, NULL)") for cell in leaves_of
    }
    found = {
        leaf: coalesce(f"_known_{cell}.{leaf}", leaf)
        for cell, leaves in leaves_of.items()
        for leaf in leaves
    }
    return (
        with_fields(sessions.withColumns(unknown), *columns)
        .withColumns(found)
        .selectExpr(*columns)
    )


def _find_frequent_cells(
    sessions: DataFrame, cells: Sequence[str], n_rows: int
) -> DataFrame:
    """The cells that recur most in a spread of the rows, as many as fit the broadcast budget with their leaves."""
    probed = sessions.filter(
        pmod(xxhash64("row_id"), lit(max(1, n_rows // _PROBED_ROWS))) == 0
    )
    recurring = count_values(probed, cells).filter(
        f"n_sessions > 1 AND octet_length(value_text) <= {_MAX_CELL_BYTES}"
    )
    n_kept = get_broadcast_budget(sessions.sparkSession) // (2 * _MAX_CELL_BYTES)
    return checkpoint(recurring.orderBy(desc("n_sessions")).limit(n_kept))
