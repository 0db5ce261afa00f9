import random

from pyspark.sql import functions as F

from scoopline.llm.nearest import integer_components, top_k


def test_top_k_equals_all_inner_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-3, 3) / 4 for _ in range(8)]) for i in range(300)]
    rows += [(400, None), (401, [0.5] * 7 + [None]), (402, [0.5] * 7 + [float("nan")]), (403, []), rows[5], rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", integer_components(F.col("embedding")).alias("components"), F.lit(1).alias("score"))
    whole = [(i, [int(256 * x) for x in v]) for i, v in rows if i < 400]
    want = set()
    for q, a in whole[:300:20]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = top_k(vectors.where("vec_id % 20 = 0"), vectors).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want
    assert len(got) == len(want)


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(1, [1, 0]), (2, [-5, 1]), (3, [1, 2, 3])], "vec_id long, components array<long>")
    assert [tuple(r) for r in top_k(vectors.where("vec_id = 1"), vectors).collect()] == [(1, 1, 2, -5)]
    assert top_k(vectors.limit(0), vectors).count() == 0
    assert top_k(vectors, vectors.limit(0)).count() == 0
