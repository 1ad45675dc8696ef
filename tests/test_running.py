import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from loanscope.operators.joins import find_hot_keys, join_lookup
from loanscope.operators.running import running_sums, take_largest, with_range_id
from tests.comparing import assert_same_rows


def test_running_sums_continue_across_ranges(spark):
    df = with_range_id(
        spark.range(1, 501).selectExpr("id", "id % 2 AS parity", "id AS amount"), "id"
    )
    actual = running_sums(df, ["parity"], ["id"], ["amount"]).collect()
    assert len({row.range_id for row in actual}) > 4
    for row in actual:
        assert row.amount_before == sum(range(row.parity, row.id, 2))
        assert row.amount_total == sum(range(row.parity, 501, 2))


def test_range_partitions_are_balanced_for_clustered_values(spark):
    df = with_range_id(
        spark.range(10_000).selectExpr("0.5 + id * 1e-14 AS score"), "score"
    )
    assert df.groupBy("range_id").count().agg(F.max("count")).first()[0] < 1500


@pytest.mark.parametrize("n", [0, 1, 20, 57, 100, 150])
def test_take_largest_breaks_ties_by_the_lower_id(spark, n):
    df = spark.range(100).selectExpr("id", "double(if(id % 5 = 0, id, 3)) AS size")
    assert_same_rows(
        take_largest(df, n, "size", "id"), df.orderBy(desc("size"), "id").limit(n)
    )


def test_broadcast_and_salted_lookup_joins_match_inner_join(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS found")
    assert [row.key for row in find_hot_keys(df, "key").collect()] == [0]
    for limit in (0, 10_000):
        assert_same_rows(
            join_lookup(df, lookup_df, "key", "id", max_broadcast_rows=limit),
            df.join(lookup_df, "key"),
        )
