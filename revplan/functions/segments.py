"""Customer segment spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The known customer segments, in their canonical spelling.
KNOWN_SEGMENTS = ["SMB", "Mid", "Enterprise"]


def normalise_segment(seg: Column) -> Column:
    """Trimmed segment, spelled as a known segment when it matches one ignoring case."""
    t = F.trim(seg)
    out = t
    for s in reversed(KNOWN_SEGMENTS):
        out = F.when(F.lower(t) == s.lower(), F.lit(s)).otherwise(out)
    return out
