"""Tests for reading a mapping's configured source: tables, stored SQL, folders, files and databases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from tests.helpers import CLOCK, assert_rows_equal, at, context, get_physical_plan
from tests.plain_files import zipped
from tierline.folders import generate_unique_name
from tierline.frames import create_local_df
from tierline.mapping import TableMapping
from tierline.plans.bronze import BronzeTable, load_database_changes
from tierline.sources import quoted
from tierline.sources.database import Database
from tierline.sources.files import read_csv
from tierline.sources.reader import SourceReader, Storage
from tierline.sources.stored_sql import profile_queries, run_query
from tierline.sources.zipped import read_zipped_csv

ORDERS = [
    (number, f" o{number}", at(abs(number or 0)))
    for number in (None, -5, *range(10), 10_000)
]


@pytest.fixture
def stock(spark, warehouse):
    table = warehouse.table("dev_main", "stock", "items")
    table.append(create_local_df(spark, [(1,), (2,)], "id int"))
    return table


@pytest.fixture(scope="module")
def database(spark):
    """Create an in-memory Derby database embedded in the Spark JVM, so no server is required."""
    url = f"jdbc:derby:memory:{generate_unique_name('orders')}"
    orders_df = create_local_df(
        spark, ORDERS, "id int, code string, changed timestamp_ntz"
    )
    for table_name in ("sales.orders", "orders"):
        orders_df.write.jdbc(f"{url};create=true", table_name)
    return Database(url, max_connections=4)


def read(warehouse, connection, **settings):
    reader = SourceReader(
        warehouse.spark,
        warehouse,
        {"source": connection},
        source_types={"lake": "blob"},
    )
    return reader.read(TableMapping(1, connection_key="source", **settings), context())


@pytest.mark.parametrize("text", [None, "", " ", "null", "NULL"])
def test_reads_source_table_when_stored_sql_is_unset(warehouse, stock, text):
    table_settings = {
        "source_catalog": "DEV_main",
        "source_schema": "stock",
        "source_table": "Items",
    }
    assert_rows_equal(
        read(
            warehouse,
            None,
            source_type="Table",
            transformation_code=text,
            **table_settings,
        ),
        [(1,), (2,)],
    )


def test_stored_sql_supports_three_part_names_comments_and_trailing_semicolon(
    spark, warehouse, stock
):
    query = """WITH big AS (SELECT id FROM `dev_main`.stock.items WHERE id > 1) -- it's the {larger} one
               SELECT big.id, 'dev_main.stock.items' FROM big JOIN dev_main.stock.items USING (id);"""
    assert_rows_equal(run_query(spark, query, warehouse), [(2, "dev_main.stock.items")])


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE {}", "INSERT INTO {} VALUES (3)", "SELECT 1; DROP TABLE {}"],
)
def test_stored_sql_is_read_only(spark, warehouse, stock, statement):
    with pytest.raises(AnalysisException):
        run_query(spark, statement.format(stock.identifier), warehouse)
    assert_rows_equal(stock.read(), [(1,), (2,)])


def test_profile_queries_handles_empty_results_and_duplicate_column_names(spark):
    queries = {
        1: "SELECT id, NULL AS id FROM range(3)",
        2: "SELECT id FROM range(0)",
        3: "SELECT 1 / id FROM range(1)",
    }
    fields = ("mapping_id", "column_no", "row_count", "null_count", "status")
    profiles = [
        tuple(map(entry.get, fields)) for entry in profile_queries(spark, queries)
    ]
    assert profiles == [
        (1, 1, 3, 0, "OK"),
        (1, 2, 3, 3, "OK"),
        (2, 1, 0, 0, "OK"),
        (3, 0, None, None, "FAILED"),
    ]


@pytest.mark.parametrize(
    ("written", "named"), [("parquet", None), ("orc", "ORC"), ("json", "json")]
)
def test_reads_folder_in_configured_format(spark, warehouse, tmp_path, written, named):
    spark.range(2).write.save(str(tmp_path / "lake/items"), written)
    settings = {
        "source_file_path": "lake/",
        "source_table": "items",
        "source_file_type": named,
    }
    assert_rows_equal(
        read(warehouse, Storage(str(tmp_path)), source_type="Lake", **settings),
        [(0,), (1,)],
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"source_type": "queue"}, "source type"),
        ({"source_type": "blob", "source_file_type": "sheet"}, "file format"),
        (
            {"source_type": "file", "source_file_path": "../elsewhere"},
            "names nothing below",
        ),
        ({"source_type": "jdbc"}, "No database connection"),
    ],
)
def test_invalid_source_settings_raise(warehouse, tmp_path, settings, message):
    with pytest.raises(ValueError, match=message):
        read(warehouse, Storage(str(tmp_path)), source_table="items", **settings)


@pytest.mark.parametrize("name", ["items.csv", "items.csv.zip"])
def test_csv_read_infers_schema_and_adds_lineage(warehouse, tmp_path, name):
    csv_bytes = b'id;cost;due;name\n1;2.5;2024-01-31;"a;""b"\n2;;;\n'
    is_zipped = name.endswith("zip")
    (tmp_path / name).write_bytes(
        zipped({"z.csv": "other\n1", "a.csv": csv_bytes}) if is_zipped else csv_bytes
    )
    storage = Storage(str(tmp_path), "erp", zipped=is_zipped)
    df = read(
        warehouse, storage, source_type="file", source_table="items", src_delimiter=";"
    )
    assert df.dtypes[:4] == [
        ("id", "int"),
        ("cost", "double"),
        ("due", "date"),
        ("name", "string"),
    ]
    lineage = (CLOCK, "erp", str(tmp_path / name))
    assert_rows_equal(
        df,
        [
            (1, 2.5, date(2024, 1, 31), 'a;"b', *lineage),
            (2, None, None, None, *lineage),
        ],
    )


def test_plain_and_zipped_files_infer_the_same_lossless_types(spark, tmp_path):
    values_by_type = {
        "decimal(20,0)": ["12345678901234567890", "12345678901234567891"],
        "decimal(21,18)": ["100", "0.123456789012345678"],
        "double": ["1.0E-5", "0.30000000000000004"],
        "timestamp_ntz": ["2024-03-10 02:30:00", "2024-03-10T02:30:00.000001"],
        "timestamp": ["2024-03-10T02:30:00Z", ""],
        "string": ["007", "7"],
    }
    text = "\n".join(
        ";".join(line) for line in (values_by_type, *zip(*values_by_type.values()))
    )
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "a.zip").write_bytes(zipped({"a.csv": text}))
    for df in (
        read_csv(spark, f"{tmp_path}/a.csv", None, ";"),
        read_zipped_csv(spark, str(tmp_path), None, ";"),
    ):
        assert df.dtypes == [(data_type, data_type) for data_type in values_by_type]
        assert [row[0] for row in df.collect()] == list(
            map(Decimal, values_by_type["decimal(20,0)"])
        )


def test_archives_are_distributed_evenly_across_partitions(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism
    for i in range(num_partitions):
        (tmp_path / f"{i}.zip").write_bytes(zipped({"a.csv": f"id\n{i}\n"}))
    rows = (
        read_zipped_csv(spark, str(tmp_path))
        .selectExpr("id", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        sorted(row.id for row in rows)
        == sorted(row.task for row in rows)
        == list(range(num_partitions))
    )


def test_read_csv_fails_on_malformed_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cost\n12x\n")
    with pytest.raises(Exception, match="12x"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("cost int")).collect()


def test_read_zipped_csv_merges_schemas_and_splits_blocks_at_record_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoted, "BLOCK_BYTES", 3)
    (tmp_path / "a.zip").write_bytes(
        zipped({"a.csv": 'id,name\n1,12" roll\n\n\n\n\n2,"x\n""\ny,\n"\n3,z'})
    )
    (tmp_path / "b.zip").write_bytes(zipped({"b.csv": "dock,ID\nnorth,4\n"}))
    expected = [
        (1, '12" roll', None),
        (2, 'x\n"\ny,\n', None),
        (3, "z", None),
        (4, None, "north"),
    ]
    assert_rows_equal(read_zipped_csv(spark, str(tmp_path)), expected)


def test_read_zipped_csv_supports_all_members_and_requires_at_least_one_csv(
    spark, tmp_path
):
    schema = StructType.fromDDL("id int, name string")
    (tmp_path / "a b.zip").write_bytes(
        zipped({"a.csv": "ID\n1\n", "b.csv": 'name,id\n"x\ny",2', "c.csv": "id\n"})
    )
    assert_rows_equal(
        read_zipped_csv(spark, str(tmp_path), schema, all_members=True),
        [(1, None), (2, "x\ny")],
    )
    (tmp_path / "none.zip").write_bytes(zipped({"readme.txt": "nothing"}))
    with pytest.raises(PySparkException, match="no top-level .csv member"):
        read_zipped_csv(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize("schema", ["sales", None])
def test_partitioned_jdbc_read_returns_each_row_once(spark, database, schema):
    df = database.read_table(spark, "orders", schema, split_by=["code", "ID"])
    assert "numPartitions=4" in get_physical_plan(df)
    assert_rows_equal(df, ORDERS)


@pytest.mark.parametrize("kind", ["TIMESTAMP", "DATE"])
def test_jdbc_read_without_integer_column_partitions_by_date_or_timestamp(
    spark, database, kind
):
    df = database.read_query(
        spark, f'SELECT "code", CAST("changed" AS {kind}) AS moment FROM orders'
    )
    assert "numPartitions=4" in get_physical_plan(df)
    assert_rows_equal(df.select("code"), [(code,) for _, code, _ in ORDERS])


def test_watermark_filter_is_inclusive_and_pushed_down(spark, database):
    query = 'SELECT * FROM sales.orders WHERE "id" < 100 -- the usual ones'
    df = database.read_query(spark, query, ["id"], changed_since=("Changed", at(8)))
    assert ") Filter" not in get_physical_plan(df)
    assert_rows_equal(df.select("id"), [(8,), (9,)])
    assert_rows_equal(
        database.read_query(spark, query, ["id"], changed_since=("changed", at(99))), []
    )


def test_incremental_database_load_resumes_from_load_info_watermark(
    warehouse, database
):
    bronze = BronzeTable(
        warehouse.partitioned_table("bronze", "sales", "orders"), ["id"]
    )
    load_info = warehouse.table("bronze", "sales", "load_info")
    for hour in (2, 4):
        query = f'SELECT * FROM orders WHERE "id" BETWEEN 1 AND {hour}'
        load_database_changes(
            bronze, database, query, "changed", load_info, context(instant=at(hour))
        )
    assert_rows_equal(bronze.table.read().select("id"), [(1,), (2,), (2,), (3,), (4,)])


def test_database_repr_hides_password():
    # These are dummy credentials.
    database = Database.at(
        "postgresql", "db.example", 5432, "erp", user="loader", password="not-a-secret"
    )
    assert database.url == "jdbc:postgresql://db.example:5432/erp"
    assert "not-a-secret" not in repr(database)
