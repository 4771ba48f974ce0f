"""Combine validation checks into a single reject reason."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass.

    Each keyword is a reject reason and its value is the condition valid rows must satisfy, e.g.
    ``first_failed_check(bad_width=F.size("cells") == 15)``.
    """
    reason = None
    for name, condition in reversed(checks.items()):
        reason = F.when(condition, reason).otherwise(name)
    return reason
