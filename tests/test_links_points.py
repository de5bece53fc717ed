import pytest
from pyspark.sql import functions as F

from quarry.plans import links as lk


def test_backlinks_explode_to_edges(spark, sf001):
    edges = lk.link_edges(spark, sf001)
    back = lk.backlinks(spark, sf001).select("dst", F.explode("sources").alias("src"))
    assert back.count() == edges.count()
    assert back.exceptAll(edges.select("dst", "src")).count() == 0
