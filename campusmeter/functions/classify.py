"""Select the dominant code from a request's weighted research codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dominant_code(codes: Sequence[Column], weights: Sequence[Column]) -> Column:
    """Return the highest-weighted code. The first code ranks last in ties, but is used if any weight is null."""
    has_all_weights = F.array_size(F.array_compact(F.array(*weights))) == len(weights)
    result = F.when(~has_all_weights, codes[0])
    for code, weight in zip(codes[1:], weights[1:], strict=True):
        result = result.when(weight == F.greatest(*weights), code)
    return result.otherwise(codes[0])
