"""Scalar expressions: rounding, time, vector arithmetic, reproducible draws and payload checks.

Everything here is composed from built-in functions so that it runs inside the JVM; vector
arithmetic uses array higher-order functions on ``array<double>``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round4(x) -> Column:
    """Round half up to 4 decimals on doubles: floor(x * 10000 + 0.5) / 10000.

    Scores are rounded before they are sorted, so the rounding rule decides ranks. Neither
    ``round`` nor ``bround`` matches this rule at every tie.
    """
    return F.floor(_col(x).cast("double") * F.lit(10000.0) + F.lit(0.5)).cast("double") / F.lit(10000.0)


def epoch_seconds(ts) -> Column:
    """Timestamp as (fractional) epoch seconds, a double."""
    return F.unix_micros(_col(ts)).cast("double") / F.lit(1_000_000.0)


def epoch_millis(ts) -> Column:
    return F.unix_millis(_col(ts))


def micros(delta: timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` as a bigint."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def _sum_squares(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def vector_norm(v) -> Column:
    """Length of a vector as a double; null when the vector is null or holds a null."""
    return F.sqrt(_sum_squares(_col(v)))


def unit_vector(v) -> Column:
    """The vector scaled to length 1 as ``array<double>``; null when null, empty or all zero.

    Normalising once per entity leaves one dot product per pair of entities. The norm is
    computed once per row and carried into the element-wise lambda as a value.
    """
    v = _col(v)
    with_norm = F.struct(v.alias("v"), F.sqrt(_sum_squares(v)).alias("n"))
    return scale_by_norm(with_norm)


def scale_by_norm(vec_and_norm: Column) -> Column:
    """Divide each element of ``vec_and_norm.v`` by ``vec_and_norm.n`` (null when n is 0 or v empty).

    The norm is repeated into an array once per row and zipped with the vector, so the lambda
    reads a value instead of re-evaluating the norm for every element.
    """
    n = vec_and_norm["n"]
    v = vec_and_norm["v"]
    scaled = F.zip_with(v, F.array_repeat(n, F.size(v)), lambda x, d: x.cast("double") / d)
    return F.when((F.size(v) > 0) & (n > 0), scaled)


def dot_product(a, b) -> Column:
    """Dot product of two equally long vectors (null entries count as 0)."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)))
    return F.aggregate(prods, F.lit(0.0), lambda acc, p: acc + p)


def seeded_uniform_vector(key, seed: str, dim: int) -> Column:
    """``dim`` floats in [-1, 1) drawn from ``seed`` and ``key`` only.

    Draw i takes the low 24 bits of the 64-bit xxHash of (seed, key, i) over 2^24, so reruns
    and any partitioning give the same vector; 24 bits keep every value exact as a float, the
    largest being 1 - 2^-23.
    """
    key = _col(key)

    def draw(i):
        h = F.xxhash64(F.lit(seed), key, i)
        unit = F.pmod(h, F.lit(1 << 24)).cast("double") / F.lit(float(1 << 24))
        return (unit * F.lit(2.0) - F.lit(1.0)).cast("float")

    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), draw)


# Characters of the standard base64 alphabet, including the pad character.
_BASE64_DISCARD = r"[^A-Za-z0-9+/=]"
# Whole groups of four, optionally ending in one group padded with '==' or '='.
_BASE64_PADDED = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def clean_base64(s) -> Column:
    """Drop every character outside the base64 alphabet."""
    return F.regexp_replace(_col(s), _BASE64_DISCARD, "")


def is_padded_base64(cleaned) -> Column:
    """True when an already cleaned payload is correctly padded standard base64."""
    return _col(cleaned).rlike(_BASE64_PADDED)


def stable_uuid(namespace: str, *keys) -> Column:
    """A UUID-shaped id derived from md5 of a namespace and keys: unique per key, same on rerun."""
    h = F.md5(F.concat_ws("\u0001", F.lit(namespace), *[_col(k).cast("string") for k in keys]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def utf8_length(s) -> Column:
    """Length in UTF-8 bytes, 0 for null."""
    return F.coalesce(F.octet_length(_col(s)), F.lit(0)).cast("long")


def code_points(s) -> Column:
    """Length in Unicode code points, 0 for null."""
    return F.coalesce(F.char_length(_col(s)), F.lit(0))
