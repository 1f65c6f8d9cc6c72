"""Category codes follow binary text order."""

from pyspark.sql import functions as F

from lendwise.operators import categories


def test_codes_follow_text_order(spark):
    values = ["b", "B", "a", "a ", None, "MORTGAGE", "rent", "b", "Z"] + [f"v{i:03d}" for i in range(150)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, home_ownership string")
    codes = categories.category_codes(rows.repartition(5), ["home_ownership"])
    expected = sorted({v for v in values if v is not None}, key=lambda s: s.encode())
    got = sorted((r["code"], r["value"]) for r in codes.collect())
    assert got == list(enumerate(expected))
    encoded = {r["id"]: r["home_ownership"] for r in categories.encode_categories(rows, ["home_ownership"]).collect()}
    assert encoded[4] == -1
    assert all(encoded[i] == expected.index(v) for i, v in enumerate(values) if v is not None)


def test_a_value_that_most_rows_share_moves_no_rows(spark):
    rows = spark.range(4000, numPartitions=8).select("id", F.when(F.col("id") % 100 > 0, "debt").alias("purpose"), F.spark_partition_id().alias("before"))
    coded = categories.encode_categories(rows, ["purpose"])
    assert coded.filter(F.spark_partition_id() != F.col("before")).isEmpty()
    assert {(r.purpose, r["count"]) for r in coded.groupBy("purpose").count().collect()} == {(0, 3960), (-1, 40)}
