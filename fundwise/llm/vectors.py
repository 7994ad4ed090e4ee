"""Embedding vectors as whole numbers, for operators whose results must be exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 24  # magnitude of a component; sums of products then fit 64 bits


def is_sound(vector: Column) -> Column:
    """Whether a vector has components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x; fails if one is LARGEST or more."""
    far = F.exists(vector, lambda x: F.abs(x * scale) >= LARGEST)
    scaled = F.transform(vector, lambda x: F.floor(x * scale))
    return F.when(far, F.raise_error(F.lit("a vector component is too large"))).otherwise(scaled)
