"""DataFrame -> DataFrame building blocks."""

from covisit.operators import (
    baskets,
    ordering,
    sessions,
    similarity,
    sketches,
    skew,
    tables,
    text,
    times,
    views,
)
