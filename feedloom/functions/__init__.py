"""Column-level building blocks shared by the operators. All are built-in Spark expressions."""

from feedloom.functions.scalars import (
    round4, epoch_seconds, epoch_millis, micros_between, unit_vector, dot_product, vector_norm,
    seeded_uniform_vector, clean_base64, is_padded_base64, stable_uuid, utf8_length, code_points,
)

__all__ = [
    "round4", "epoch_seconds", "epoch_millis", "micros_between", "unit_vector", "dot_product", "vector_norm",
    "seeded_uniform_vector", "clean_base64", "is_padded_base64", "stable_uuid", "utf8_length", "code_points",
]
