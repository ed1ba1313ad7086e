"""Columns of the input that are named like those an operator adds for itself."""

from cartwheel.llm import credentials, exact


def test_input_columns_survive(spark):
    secret = "password = hunter2hunter2"  # made up for the test
    docs = spark.createDataFrame([(1, secret, "k", "s"), (2, secret, "k2", "s2")], "doc_id long, text string, _key string, _Spans string")
    assert list(map(tuple, exact.drop_equal_texts(docs).collect())) == [(1, secret, "k", "s")]
    assert sorted(map(tuple, credentials.mask_credentials(docs).collect())) == [(1, "[CREDENTIAL]", "k", "s"), (2, "[CREDENTIAL]", "k2", "s2")]
