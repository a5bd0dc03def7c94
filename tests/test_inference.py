"""Tests that schema inference accounts for every value while running regex matches and casts on only a few."""

from pyspark.sql.functions import udf

from tierline.frames import create_local_df
from tierline.operators import inference
from tierline.operators.inference import infer_schema

# (typical value, outlier, expected common type). The invalid dates and timestamps are intentional.
CASES = [
    ("7", "2147483647", "int"),
    ("7", "-2147483648", "int"),
    ("7", "2147483648", "bigint"),
    ("3000000000", "9223372036854775807", "bigint"),
    ("3000000000", "9223372036854775808", "decimal(19,0)"),
    ("-123456789", "0.1234567890123456789", "decimal(28,19)"),
    ("+1.123456", "12345678901234567890", "decimal(26,6)"),
    ("123", "1e5", "double"),
    ("123", "07", "string"),
    ("123", "", "string"),
    ("123", "1\n", "string"),
    ("2024-01-31", "2024-02-29", "date"),
    ("2024-01-31", "2023-02-29", "string"),
    ("2024-01-31", "2024-04-31", "string"),
    ("2024-01-31 23:59:59.123456", "2024-02-29T00:00:00", "timestamp_ntz"),
    ("2024-01-31 23:59:59.123456", "2024-01-31 24:00:00", "string"),
    ("2024-01-31 23:59:59-17:59", "2024-01-31 00:00:00Z", "timestamp"),
    ("2024-01-31 23:59:59-17:59", "2024-01-31 00:00:00+19:00", "string"),
    ("FALSE", "true", "boolean"),
    ("FALSE", "t", "string"),
    (None, "5", "int"),
    (None, None, "string"),
]


def test_inferred_type_accounts_for_single_outlier(spark):
    typical_row, outlier_row, expected = zip(*CASES)
    schema = ", ".join(f"c{index} string" for index in range(len(CASES)))
    raw_df = create_local_df(
        spark, [typical_row] * 50 + [outlier_row] + [typical_row] * 50, schema
    ).coalesce(1)
    assert (
        tuple(field.dataType.simpleString() for field in infer_schema(raw_df))
        == expected
    )


def test_common_formats_skip_per_value_regex_matching(spark, monkeypatch):
    match_count = spark.sparkContext.accumulator(0)
    original_matches = inference.matches

    @udf("string")
    def count_calls(text):
        match_count.add(1)
        return text

    monkeypatch.setattr(
        inference,
        "matches",
        lambda text, pattern: original_matches(count_calls(text), pattern),
    )
    raw_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "string(id) AS id", "id || '.25' AS cost", "'n' || id AS name"
    )
    assert (
        infer_schema(raw_df).simpleString() == "struct<id:int,cost:double,name:string>"
    )
    assert 0 < match_count.value < 1_000
