"""Text fragments for the reference SQL that states what a report returns.

Each report module keeps, beside its DataFrame code, a DuckDB query over the
raw tables (registered as views under their names).  The tests run both and
compare.  These helpers spell the exact rounding rule once.
"""

from __future__ import annotations


def r2(n: str, d: str) -> str:
    """DuckDB text for ``n / d`` rounded half away from zero to 2 places."""
    nn = f"CAST({n} AS HUGEINT)"
    dd = f"CAST({d} AS HUGEINT)"
    return (
        f"CAST(CAST((CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -1 ELSE 1 END) * "
        f"((200 * abs({nn}) + abs({dd})) // NULLIF(2 * abs({dd}), 0)) AS DECIMAL(38,0)) * 0.01 "
        f"AS DECIMAL(20,2))"
    )


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


B = "(SELECT DISTINCT * FROM bookings)"
P = "(SELECT DISTINCT * FROM payments)"
ACTIVE = "booking_status IS NOT NULL AND booking_status <> 'cancelled'"
