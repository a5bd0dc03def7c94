"""End-to-end CLI tests from config sheets to exports, plus environment setup and mapping validation tests."""

import csv
import json

import pytest

from tests.helpers import assert_rows_equal, at, context
from tierline import cli, schemas
from tierline.config import Config
from tierline.context import utc_now
from tierline.folders import generate_unique_name
from tierline.frames import create_local_df
from tierline.mapping import collect_mappings
from tierline.plans.environment import SetupStep
from tierline.plans.jobs import JobRunner
from tierline.plans.preflight import mapping_problems
from tierline.sources.reader import SourceReader

LAYERS = ("bronze", "silver", "gold", "export")


def write_sheet(path, columns, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def step(job_id, source, target, **settings):
    identifiers = {
        "source_catalog": source,
        "target_catalog": target,
        "source_table": "items",
        "target_table": "items",
    }
    defaults = {
        "source_type": "table",
        "source_schema": "stock",
        "target_schema": "stock",
        "primary_key": "['id']",
    }
    return (
        {"id": job_id * 10, "job_id": job_id, "active_flag": True}
        | identifiers
        | defaults
        | settings
    )


def test_nightly_runs_end_to_end_from_csv_to_export(spark, tmp_path, capsys):
    query = 'SELECT id, name -- for the "rush" desk\nFROM dev_gd.stock.items'
    file_mapping = step(1, None, "dev_bz", source_type="file", connection_key="erp")
    mappings = [
        file_mapping,
        file_mapping | {"id": 11, "source_table": "late", "target_table": "late"},
        step(2, "prd_bz", "dev_sv", scd="2"),
        step(
            3, "dev_sv", "dev_gd", load_type="INCREMENTAL", target_exclusions="['COST']"
        ),
        step(
            4,
            None,
            "dev_out",
            transformation_code=query,
            usecase="Shop",
            export_file_name="shop",
        ),
    ]
    jobs = [
        {"job_id": job_id, "job_name": f"stock_{layer}"}
        for job_id, layer in enumerate(LAYERS, start=1)
    ]
    env_name = generate_unique_name("qa")
    bronze = {
        "layer": "bronze",
        "catalog": f"{env_name}_bz",
        "schema": "stock",
        "name": "items",
        "from_files": True,
    }
    settings = {
        "environment": env_name,
        "warehouse": str(tmp_path / "tables"),
        "export_root": str(tmp_path / "out"),
        "connections": {
            "erp": {
                "type": "storage",
                "base_path": str(tmp_path),
                "source_system": "erp",
            }
        },
        "layouts": {"shop": {"type": "fixed_width", "widths": {"id": 2, "name": 4}}},
        "layer_tables": [
            bronze
            | {
                "columns": "id bigint, name string, cost decimal(6,2)",
                "tags": {"owner": "stock"},
            }
        ],
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))
    environment = Config(**settings).open_environment(spark)

    def run_cli(*args):
        return cli.main(["--config", str(tmp_path / "config.json"), *args], spark)

    def run_layer(layer, run_id, *options):
        return run_cli(
            "run", f"stock_{layer}", "--layer", layer, "--run-id", run_id, *options
        )

    mapping_sheet = write_sheet(
        tmp_path / "mappings.csv", schemas.MAPPINGS_SCHEMA.names, mappings
    )
    job_sheet = write_sheet(
        tmp_path / "jobs.csv", [*schemas.JOBS_SCHEMA.names, "_rescued_data"], jobs
    )
    assert (
        run_cli("setup", "--mapping-sheet", mapping_sheet, "--job-sheet", job_sheet)
        == 0
    )

    (tmp_path / "items.csv").write_text("id,name,cost\n1,nut,1.5\n2,bolt,2\n3,pin,3\n")
    assert [run_layer(layer, "monday") for layer in LAYERS] == [1, 0, 0, 0]
    (tmp_path / "late.csv").write_text("id\n1\n")
    assert run_layer("bronze", "monday", "--resume") == 0
    (tmp_path / "late.csv").write_text("id\n2\n")
    rollback_ts = utc_now()
    (tmp_path / "items.csv").write_text("id,name,cost\n1,nut,1.50\n2,BOLT,2\n4,cog,4\n")
    assert [run_layer(layer, "tuesday") for layer in LAYERS] == [0, 0, 0, 0]

    gold = environment.warehouse.partitioned_table(f"{env_name}_gd", "stock", "items")
    assert_rows_equal(
        gold.read(),
        [(1, "nut", "monday"), (2, "BOLT", "tuesday"), (4, "cog", "tuesday")],
    )
    changes_df = spark.read.text(str(tmp_path / "out/shop/changes/000002"))
    assert_rows_equal(changes_df, [("U 2BOLT",), ("D 3pin ",), ("I 4cog ",)])
    monday_loads_df = environment.ledger.loads().filter(
        "run_id = 'monday' AND layer = 'bronze'"
    )
    assert_rows_equal(
        monday_loads_df.select("mtdt_id", "status"),
        [(1, "SUCCESS"), (2, "FAILED"), (2, "SUCCESS")],
    )
    tags = environment.warehouse.partitioned_table(
        f"{env_name}_bz", "stock", "items"
    ).tags()
    assert tags == {"medallion_layer": "bz", "owner": "stock"}

    assert (
        run_cli("rollback", f"{env_name}_sv.stock.items", "--to", str(rollback_ts))
        == run_layer("gold", "wednesday")
        == 0
    )
    assert_rows_equal(
        gold.read(), [(1, "nut", "monday"), (2, "bolt", "monday"), (3, "pin", "monday")]
    )

    assert run_cli("compact-ledger") == 0
    assert [run_cli("report", report) for report in cli.REPORTS] == [0] * len(
        cli.REPORTS
    )
    assert "stock_silver" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no job named"):
        run_cli("run", "stock_platinum", "--layer", "gold")


def test_incremental_mappings_read_only_new_rows_in_each_layer(
    spark, warehouse, environment
):
    runner = JobRunner(environment, SourceReader(spark, warehouse), rows_per_range=1)
    source = warehouse.table("erp", "stock", "items")
    silver = warehouse.partitioned_table("sv", "stock", "items")
    settings = {"load_type": "incremental", "watermark_column": "seen", "scd": "1"}
    steps = [step(1, "erp", "bz", **settings), step(2, "bz", "sv", **settings)]
    mappings = collect_mappings(create_local_df(spark, steps, schemas.MAPPINGS_SCHEMA))
    read_counts = []
    for hour, changes in enumerate(([(1, 1), (2, 2), (1, 3), (3, 3)], [(2, 4)])):
        source.append(create_local_df(spark, changes, "id int, seen int"))
        for layer, mapping in zip(LAYERS, mappings):
            [outcome] = runner.run_mappings(
                "stock", [mapping], layer, context(instant=at(hour))
            )
            read_counts.append(outcome.result.records_read)
    assert (read_counts, len(silver.parts())) == ([4, 4, 1, 1], 3)
    assert_rows_equal(silver.read().select("id", "seen"), [(1, 3), (2, 4), (3, 3)])


def test_mapping_sheet_defaults_to_sequential_ids_and_current_user(
    spark, environment, tmp_path
):
    columns = [
        name
        for name in schemas.MAPPINGS_SCHEMA.names
        if name not in ("id", "created_by")
    ]
    texts = ["z", ' "a" \\d\r\nb\n', "null"]
    environment.load_mapping_sheet(
        write_sheet(
            tmp_path / "m.csv", columns, [{"transformation_code": t} for t in texts]
        )
    )
    user = spark.sql("SELECT current_user()").first()[0]
    stored_df = environment.mappings.read().select(
        "id", "transformation_code", "created_by"
    )
    assert_rows_equal(
        stored_df,
        [(mapping_id, text, user) for mapping_id, text in enumerate(texts, start=1)],
    )


def test_setup_runs_only_selected_steps_and_clears_ledger_only_on_reset(environment):
    environment.set_up(steps={SetupStep.RUN_LEDGER})
    assert [table.exists() for table in environment.ledger.tables] == [
        True,
        False,
        False,
    ]
    with environment.ledger.run(context(), "gold"):
        environment.set_up()
    assert environment.ledger.runs().count() == 1
    environment.set_up(reset=True)
    assert environment.ledger.runs().count() == 0


def test_connection_can_override_control_table_names(spark, tmp_path):
    overrides = {"loads": "site.audit.loads", "jobs": "setup.jobs"}
    config = Config(
        "dev",
        str(tmp_path),
        connections={"site": {"type": "tables", "control_tables": overrides}},
    )
    site_env = config.job_runner(spark, "site").environment
    assert (site_env.ledger.load_table.name, site_env.jobs.name) == (
        "site.audit.loads",
        "dev_operations.setup.jobs",
    )
    assert site_env.mappings.name == config.open_environment(spark).mappings.name


def test_database_secrets_are_read_from_environment_variables(
    spark, tmp_path, monkeypatch
):
    # Dummy password, used only in this test.
    monkeypatch.setenv("ERP_PASSWORD", "not-a-secret")
    credentials = {
        "options": {"user": "u"},
        "options_from_env": {"password": "ERP_PASSWORD"},
    }
    erp = {"type": "database", "url": "jdbc:x"} | credentials
    runner = Config("dev", str(tmp_path), connections={"erp": erp}).job_runner(spark)
    assert runner.reader.connections["erp"].options == {
        "user": "u",
        "password": "not-a-secret",
    }


def test_preflight_detects_each_mapping_error_type(spark):
    cases = [
        ({}, None),
        ({"job_id": None}, "UNKNOWN_JOB"),
        ({"source_type": "table "}, "BAD_SOURCE_TYPE"),
        ({"source_table": " ", "transformation_code": "Null"}, "NO_SOURCE"),
        ({"target_schema": ""}, "NO_TARGET"),
        ({"primary_key": "['a',]"}, "BAD_KEY_LIST"),
        ({"primary_key": "[ ]", "flow_type": "Silver"}, "KEYLESS_MERGE"),
        ({"load_type": "incremental"}, "NO_WATERMARK"),
        ({"target_catalog": "shared"}, "SHARED_TARGET"),
        ({"target_catalog": "SHARED"}, "SHARED_TARGET"),
        ({"target_catalog": "c0", "source_type": None, "active_flag": None}, None),
    ]
    mappings = [
        step(1, "source", f"c{n}") | {"id": n} | overrides
        for n, (overrides, _) in enumerate(cases)
    ]
    jobs_df = create_local_df(
        spark, [{"job_id": 1}, {"job_id": 1}, {}], schemas.JOBS_SCHEMA
    )
    problems_df = mapping_problems(
        create_local_df(spark, mappings, schemas.MAPPINGS_SCHEMA), jobs_df
    )
    assert_rows_equal(
        problems_df, [(n, problem) for n, (_, problem) in enumerate(cases) if problem]
    )
