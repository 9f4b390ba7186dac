"""Safe snake_case names for tables and columns.

The rule: put ``_`` between a lower-case ASCII letter or digit and a following
upper-case letter, lower-case everything, replace every character other than
``a-z``, ``0-9`` and ``_`` with ``_``, and prefix ``_`` when the result starts
with a digit.  Applying it twice changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAMEL = r"([a-z0-9])([A-Z])"
_UNSAFE = r"[^a-z0-9_]"


def normalize_name(name: str) -> str:
    """Driver-side form of the rule, for the handful of table and key names a plan uses."""
    out = re.sub(_CAMEL, r"\1_\2", name).lower()
    out = re.sub(_UNSAFE, "_", out)
    return "_" + out if out[:1].isdigit() else out


def normalize_name_col(name: Column) -> Column:
    """The same rule as a Spark expression, for names found in the data."""
    out = F.regexp_replace(F.lower(F.regexp_replace(name, _CAMEL, "$1_$2")), _UNSAFE, "_")
    return F.when(out.rlike("^[0-9]"), F.concat(F.lit("_"), out)).otherwise(out)
