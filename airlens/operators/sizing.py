"""Join helpers that broadcast a side only after checking how large it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast; larger ones take a shuffle join.
MAX_BROADCAST_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows, else ``df`` itself.

    Fitted lookups (medians per month, rates per month and weekday, holiday
    keys) are small but can be costly to compute, so a small one is
    materialised once as a local relation and broadcast from there: the check
    and the join do not compute it twice. Reading stops after ``max_rows + 1``
    rows, so the check stays cheap on a large input, which then takes a
    regular shuffle join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
