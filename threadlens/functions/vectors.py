"""Vector arithmetic on ``array<float>`` columns, computed in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def vector_norm(a: Column) -> Column:
    """Euclidean norm of a vector."""
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine_from_norms(a: Column, b: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine of two vectors whose norms are already known (each side's norm computed once,
    before pairing): 0 when either norm is 0. Both vectors must be present with equal length."""
    norms = norm_a * norm_b
    return F.when(norms == 0, F.lit(0.0)).otherwise(_dot(a, b) / norms)


def cosine_similarity(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double: null when either is null or their lengths differ,
    0 when either norm is 0."""
    norms = vector_norm(a) * vector_norm(b)
    cosine = F.when(norms == 0, F.lit(0.0)).otherwise(_dot(a, b) / norms)
    return F.when(a.isNull() | b.isNull() | (F.size(a) != F.size(b)), F.lit(None).cast("double")).otherwise(cosine)


def popularity_score(subscribers: Column, scale: float = 1_000_000.0) -> Column:
    """Subscribers in millions, capped at 1; null for null subscribers."""
    return F.when(subscribers.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), subscribers.cast("double") / scale))


def relevance_score(similarity: Column, popularity: Column, similarity_weight: float = 0.7,
                    popularity_weight: float = 0.3) -> Column:
    """Weighted relevance of a community to a topic: 70% similarity plus 30% popularity."""
    return F.lit(similarity_weight) * similarity + F.lit(popularity_weight) * popularity
