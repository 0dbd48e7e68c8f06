"""Token counts within a post."""

from pyspark.sql import functions as F

from echoterms.functions.text import frequencies


def test_frequencies_count_each_token_once(spark):
    rows = spark.createDataFrame([(["b", "a", "b", "B", "b"],), ([],), (["a"],)], "tokens array<string>")
    found = [r[0] for r in rows.select(F.map_entries(frequencies(F.col("tokens")))).collect()]
    assert [[tuple(entry) for entry in f] for f in found] == [[("b", 3), ("a", 1), ("B", 1)], [], [("a", 1)]]
