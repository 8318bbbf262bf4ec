"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> list:
    """About `per_label` rows of every value of `label` (all rows of rarer values), picked by a hash of the key.

    The labels are counted over all rows; the result is bounded by `per_label` rows a
    label and is the same on every run. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return []
    shares = [F.lit(x) for value, n in counts.items() for x in (value, min(PARTS, PARTS * per_label // n))]
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(PARTS))
    return sorted(rows.where(place < F.create_map(*shares)[F.col(label)]).collect(), key=lambda row: (row[key] is None, row[key]))
