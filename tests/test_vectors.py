"""Embedding, vector-store and interest jobs: properties, brute-force checks and round trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.functions.encoder import HashingEncoder
from feedloom.plans import vectors
from tests.helpers import assert_same, duck, odd_dir, scale_dir


def test_encoder_is_deterministic_unit_and_total():
    enc = HashingEncoder(384)
    texts = ["hello world", "hello world", "   ", "é🚀", "x", "a" * 20000, "Hello World"]
    m = enc.encode(texts)
    assert m.shape == (7, 384)
    assert np.allclose(np.linalg.norm(m, axis=1), 1.0, atol=1e-5)
    assert np.array_equal(m[0], m[1])
    assert np.array_equal(HashingEncoder(384).encode(["hello world"])[0], m[0])
    with pytest.raises(ValueError):
        enc.encode([None])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_embed_posts_properties(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    got = vectors.run_embed_posts(spark, root).cache()
    posts = spark.read.parquet(f"{root}/posts.parquet")
    assert got.count() == posts.count()
    norms = got.select(F.size("vector").alias("n"), F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))).alias("l")).collect()
    assert all(r.n == 384 and abs(r.l - 1.0) < 1e-3 for r in norms)
    j = got.join(posts.select("post_id", "content"), "post_id")
    same = (j.where("content IS NOT NULL AND content <> ''").groupBy("content")
            .agg(F.countDistinct("vector").alias("k")).where("k > 1"))
    assert same.count() == 0
    prev = j.where(F.col("content_preview") != F.substring(F.coalesce("content", F.lit("")), 1, 200))
    assert prev.count() == 0
    again = vectors.run_embed_posts(spark, root)
    assert got.join(again, ["post_id", "vector"], "left_anti").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_resolve_interest_vectors(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    got = vectors.run_resolve_interest_vectors(spark, root).cache()
    users = spark.read.parquet(f"{root}/users.parquet")
    assert got.count() == users.select("user_id").distinct().count()
    assert_same(got.where("NOT is_cold_start"), duck(root), vectors.RESOLVE_INTEREST_STORED_SQL)
    cold = got.where("is_cold_start").collect()
    for r in cold[:50]:
        assert len(r.vector) == 384 and all(-1.0 <= x < 1.0 for x in r.vector)
    again = vectors.run_resolve_interest_vectors(spark, root).repartition(7)
    assert got.join(again, ["user_id", "vector"], "left_anti").count() == 0


def test_cold_start_draws_stay_below_one(spark):
    from feedloom.functions.scalars import seeded_uniform_vector

    # Made-up user ids for the test.
    df = spark.range(0, 300).select(F.concat(F.lit("user-"), F.col("id").cast("string")).alias("user_id"))
    v = df.select(F.explode(seeded_uniform_vector("user_id", "seed", 384)).alias("x"))
    row = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert row.n == 300 * 384 and row.lo >= -1.0 and row.hi < 1.0
