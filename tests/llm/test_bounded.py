import pytest
from pyspark.sql.functions import xxhash64

from loanscope.llm import bounded


@pytest.mark.parametrize("n", [0, 1, 50, 9000])
def test_sample_by_hash_and_top_n_rows_match_order_by_limit(spark, monkeypatch, n):
    monkeypatch.setattr(bounded, "FAN_IN", 3)
    df = spark.range(0, 5000, 1, 20)
    hash_col = xxhash64("id")
    expected = df.orderBy(hash_col).limit(n).collect()
    assert bounded.sample_by_hash(df, hash_col, n).collect() == expected
    assert bounded.top_n_rows(df, n, hash_col).collect() == expected
