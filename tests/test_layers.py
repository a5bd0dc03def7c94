"""Tests for row hashing, audit columns, name list parsing, environment prefixes and schema conformance."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.helpers import CLOCK, assert_rows_equal, at, context, collect_row_counts
from tierline.frames import create_local_df
from tierline.functions.columns import parse_names
from tierline.functions.hashing import fingerprint
from tierline.functions.text import rewrite_environment
from tierline.functions.times import OPEN_END
from tierline.operators import layers
from tierline.operators.conform import (
    align,
    conform,
    conform_leniently,
    exclude_columns,
)
from tierline.schemas import HASH_COLUMNS, VERSION_COLUMNS


@pytest.fixture
def items(spark):
    return create_local_df(
        spark, [(1, "Ann", Decimal("10.50"))], "id int, name string, cost decimal(12,2)"
    )


def test_fingerprint_matches_known_values(spark):
    expected = [
        ("1", None, "-928762887014768240"),
        ("10.50", "Ann", "6633363322451915519"),
        ("10.5", "Ann", "8140804518731724923"),
        ("ab", "c", "-1301481789560085859"),
        ("a", "bc", "714843003905237701"),
        ("a", None, "-8582455328737087284"),
        (None, "a", "-8582455328737087284"),
        ("", None, "-7444071767201028348"),
        (None, None, "42"),
    ]
    input_df = create_local_df(
        spark, [row[:2] for row in expected], "a string, b string"
    )
    assert_rows_equal(input_df.withColumn("hash", fingerprint(["b", "a"])), expected)


def test_hashes_ignore_column_order_and_key_name_case(items):
    expected = {("-928762887014768240", "6633363322451915519"): 1}
    assert (
        collect_row_counts(
            layers.add_bronze_audit_columns(items, ["id"], context()), *HASH_COLUMNS
        )
        == expected
    )
    reordered_df = items.select("cost", "name", "id")
    assert (
        collect_row_counts(
            layers.add_bronze_audit_columns(reordered_df, ["ID", "id"], context()),
            *HASH_COLUMNS,
        )
        == expected
    )


def test_row_hash_excludes_lineage_and_existing_audit_columns(items):
    lineage_df = layers.add_lineage(
        items, context(instant=at(3)), lit("erp"), lit("a.csv")
    )
    reprocessed_df = layers.add_bronze_audit_columns(
        layers.add_bronze_audit_columns(lineage_df, ["id"], context()),
        ["id"],
        context("run_2"),
    )
    assert collect_row_counts(reprocessed_df, "row_hash", "bz_run_id") == {
        ("6633363322451915519", "run_2"): 1
    }


def test_business_column_with_lineage_column_name_is_hashed(items):
    assert (
        layers.business_columns(items.withColumn("source_system", lit("erp")))[-1]
        == "source_system"
    )


def test_missing_key_column_raises(items):
    with pytest.raises(ValueError, match="lot_code"):
        layers.add_bronze_audit_columns(items, ["id", "lot_code"], context())


def test_promote_produces_schema_of_each_layer(items):
    df = items
    for layer in ("Bronze", "SILVER", "gold"):
        df = layers.promote(df, layer, context(), ["id"])
        assert (
            df.schema.simpleString()
            == layers.layer_schema(items.schema, layer).simpleString()
        )


def test_silver_audit_columns_initialize_active_version(items):
    version_df = layers.add_silver_audit_columns(items, context()).select(
        *VERSION_COLUMNS
    )
    assert_rows_equal(
        version_df, [(CLOCK, OPEN_END, CLOCK, "tester", CLOCK, "tester", "N", "Y")]
    )


def test_unknown_layer_raises(items):
    with pytest.raises(ValueError, match="platinum"):
        layers.strip(items, "platinum")


def test_active_rows_requires_exact_flag_values(spark):
    flags = [("N", "Y"), ("n", "Y"), ("N", None), (None, "Y"), ("Y", "Y"), ("N", "N")]
    versions_df = create_local_df(
        spark, flags, "sv_delt_flg string, sv_curr_vrsn_flg string"
    )
    assert_rows_equal(layers.active_rows(versions_df), [("N", "Y")])


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (None, []),
        (" ", []),
        ("[ ]", []),
        ("['a']", ["a"]),
        (""" ['a b' , "it's"] """, ["a b", "it's"]),
    ],
)
def test_parse_names_accepts_valid_lists(text, names):
    assert parse_names(text) == names


@pytest.mark.parametrize(
    "text", ["a", "['a'", "[a]", "['a' 'b']", "('a',)", "__import__('os')"]
)
def test_parse_names_rejects_malformed_lists(text):
    with pytest.raises(ValueError):
        parse_names(text)


def test_environment_prefixes_are_rewritten_only_at_word_start(spark):
    cases = [
        ("dev_a prd_a", "qa_a qa_a"),
        ("x.stg_b\n`dev_id`", "x.qa_b\n`qa_id`"),
        ("dev_dev_a", "qa_dev_a"),
        *[
            (text, text)
            for text in (
                "my_dev_a",
                "prod_a",
                "DEV_a",
                "2dev_a",
                "édev_a",
                "𠀀dev_a",
                None,
            )
        ],
    ]
    input_df = create_local_df(spark, [case[:1] for case in cases], "text string")
    assert_rows_equal(
        input_df.withColumn("rewritten", rewrite_environment(col("text"), "qa")), cases
    )


def test_conform_casts_reorders_and_drops_columns(items):
    conformed_df = conform(items, StructType.fromDDL("COST string, Id bigint"))
    assert conformed_df.dtypes == [("COST", "string"), ("Id", "bigint")]
    assert_rows_equal(conformed_df, [("10.50", 1)])


@pytest.mark.parametrize("fit", [conform, conform_leniently, align])
def test_missing_target_column_raises(items, fit):
    with pytest.raises(ValueError, match="weight"):
        fit(items, StructType.fromDDL("id int, name string, cost double, weight int"))


def test_align_rejects_extra_source_columns(items):
    with pytest.raises(ValueError, match="cost"):
        align(items, StructType.fromDDL("id int, name string"))


def test_align_rejects_lossy_casts(items):
    assert_rows_equal(
        align(items, StructType.fromDDL("id double, name string, cost decimal(5,1)")),
        [(1, "Ann", 10.5)],
    )
    with pytest.raises(PySparkException, match="cost does not fit int"):
        align(items, StructType.fromDDL("id int, name string, cost int")).collect()


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            "int",
            {" +12 ": 12, "007": 7, "-2147483648": -(2**31)},
            ["12.5", "2147483648", "1,200", "12\n", "\t1", "١"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "2024-01-01 00:00:00", "0000-01-01"],
        ),
        ("boolean", {"YES": True, "t": True, "0": False}, ["maybe", "2"]),
        (
            "decimal(12,2)",
            {
                "-2.675": Decimal("-2.68"),
                "1.0E7": Decimal(10**7),
                ".5": Decimal("0.5"),
                "1e-999999999": Decimal(0),
            },
            ["$5", "9999999999.995", "1e999999999", "NaN", "1d", "."],
        ),
    ],
)
def test_conform_leniently_flags_invalid_values(spark, data_type, fitting, unfit):
    input_df = create_local_df(
        spark,
        [(text, text) for text in (*fitting, *unfit, " ", None)],
        "raw string, value string",
    )
    expected = [
        (text, value, "") for text, value in (fitting | {" ": None, None: None}).items()
    ]
    conformed_df = conform_leniently(
        input_df, StructType.fromDDL(f"raw string, value {data_type}")
    )
    assert_rows_equal(
        conformed_df, expected + [(text, None, "value") for text in unfit]
    )


def test_exclude_columns_ignores_case_and_missing_columns(items):
    assert exclude_columns(items, ["NAME", "margin"]).columns == ["id", "cost"]
