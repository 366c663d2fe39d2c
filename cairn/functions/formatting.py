"""Text rendering of numbers in the layouts the report files use.

Reports print doubles the way the JVM prints them: the shortest digits that
read back to the same value, plain with at least one fractional digit when
0.001 <= |x| < 10^7 and ``d.dddE<exp>`` otherwise. Spark's cast from double
to string produces exactly that layout, so rendering stays a JVM-side
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(col: Column | str, missing: float | None = None) -> Column:
    """Render a double column as report text; ``missing`` replaces nulls first."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    if missing is not None:
        c = F.coalesce(c, F.lit(missing).cast("double"))
    return c.cast("string")


NAN = float("nan")
