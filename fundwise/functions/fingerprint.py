"""Row fingerprints: MD5 of a row's content as key-sorted JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """md5 of the named columns as a JSON object with sorted keys; nulls are kept."""
    ordered = sorted(columns)
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in ordered]), {"ignoreNullFields": "false"}))


def map_fingerprint(m: Column) -> Column:
    """md5 of a string map as a JSON object with sorted keys."""
    entries = F.array_sort(F.map_entries(m))
    return F.md5(F.to_json(F.map_from_entries(entries)))
