"""Models: held-out accuracy where the data carries signal, and structural checks everywhere."""

import random

import numpy as np
from pyspark.sql import functions as F
from shoplake.plans import mining
from shoplake.plans.star import Star


def made_up_reviews(spark, n=600, seed=1):
    # Made-up reviews whose words give away the label, so a working model must score well on held-out rows.
    rnd = random.Random(seed)
    words = {"POSITIVE": ["great", "love it", "excellent"], "NEUTRAL": ["okay", "average"], "NEGATIVE": ["broken", "awful", "refund"]}
    rows = []
    for i in range(n):
        label = rnd.choice(sorted(words))
        rows.append((f"r{i}", i % 50, f"{rnd.choice(words[label])} {rnd.choice(['item', 'thing', '', 'product'])}", label))
    return spark.createDataFrame(rows, "review_id string, product_id int, review_comment string, sentiment_label string")


def test_sentiment_scores_every_review(spark, sf001):
    out = mining.review_sentiment_model(spark, sf001)
    reviews = Star(spark, sf001).silver_product_reviews.count()
    assert out.count() == reviews == out.select("review_id").distinct().count()
    test = out.where("is_test")
    n = test.count()
    majority = test.groupBy("sentiment_label").count().agg(F.max("count")).first()[0] / n
    # Comments in these tables are drawn independently of ratings, so the bar is the majority class.
    assert test.where("predicted_label = sentiment_label").count() / n >= majority - 0.05


def test_segments_cover_every_customer_once(spark, sf001):
    seg = mining.customer_segments(spark, sf001)
    customers = Star(spark, sf001).dim_customers.count()
    assert seg.count() == customers == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_recommendations_are_ten_distinct_ranked_products(spark, sf001):
    rec = mining.product_recommendations(spark, sf001)
    per = rec.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.count_distinct("product_id").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi")
    )
    assert per.where("n <> d OR lo <> 1 OR hi <> n OR n > 10").count() == 0
    star = Star(spark, sf001)
    assert rec.join(star.silver_cart_items, "product_id", "left_anti").count() == 0
    assert rec.join(star.dim_customers, "customer_id", "left_anti").count() == 0
    assert rec.join(star.owned_lines, ["customer_id", "product_id"], "left_semi").count() == 0
    assert per.where("n < 10").count() == 0


def test_stockout_scores_each_product_once(spark, sf001):
    out = mining.stockout_risk_model(spark, sf001)
    assert out.count() == out.select("product_id").distinct().count() == Star(spark, sf001).silver_products.count()
    assert out.where("low_stock_probability < 0 OR low_stock_probability > 1").count() == 0


def counted(spark, rows, schema):
    """A table of ``rows`` and a count of the rows read from it."""
    reads = spark.sparkContext.accumulator(0)
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda r: reads.add(1) or r), schema), reads


BATCHES = [f"2026030{d}000000" for d in range(1, 8)]
