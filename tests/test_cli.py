"""End-to-end CLI tests, from source files to a saved report."""

import json

import pytest

from starcask.cli import main, read_source_config
from starcask.plans.views import VIEWS
from starcask.sources.store import Store
from tests.comparison import collect_sorted_rows
from tests.tables import ts, write_rows, write_tables

FILES = {
    "products": "01|Cola|2 liter\n",
    "regions": "North|Upper|Lima|12345\n",
    "stock": "01\t03/01/2020 01:00:00 p.m.\t9\n",
    "customers_retail": "<all><cliente><CUSTOMER_ID>1</CUSTOMER_ID></cliente></all>",
    "customers_wholesale": "<all></all>",
    "employees": "EMPLOYEE_ID,FULL_NAME,CATEGORY,EMPLOYMENT_DATE,BIRTH_DATE,EDUCATION_LEVEL,GENDER",
    "holidays": "DATE,HOLIDAY\n2020-01-01,New Year\n",
}
DUMPS = {
    "billing": [
        (1, "N", 1, ts("2020-03-02"), 1, 5),
        (2, "N" * 91, 1, ts("2020-03-02"), 1, 5),
    ],
    "billing_detail": [(1, 1, 10), (2, 1, 99)],
    "billing_legacy": [],
    "prices": [(1, ts("2020-01-01"), 1.5)],
    "discounts": [(1, ts("2020-01-01"), None, 10.0, 20)],
}


def write_json(path, content) -> str:
    path.write_text(json.dumps(content))
    return str(path)


@pytest.fixture(scope="module")
def source_list(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("sources")
    write_tables(source_dir, **DUMPS)
    sources = {name: str(source_dir / f"{name}.parquet") for name in DUMPS}
    for name, content in FILES.items():
        (source_dir / name).write_text(content)
        sources[name] = str(source_dir / name)
    return "--sources=" + write_json(source_dir / "sources.json", sources)


@pytest.fixture(scope="module")
def staging(spark, source_list, tmp_path_factory):
    option = f"--staging={tmp_path_factory.mktemp('staging')}"
    main(["stage", source_list, option])
    return option


def test_invalid_folder_or_source_name_exits_with_error_message(
    spark, tmp_path, capsys
):
    invalid_config_path = write_json(tmp_path / "sources.json", {"price": "nowhere"})
    for command, message in [
        (["audit", f"--warehouse={tmp_path}"], "holds no table"),
        (["update", f"--warehouse={tmp_path}"], "holds no warehouse"),
        (
            ["stage", f"--sources={invalid_config_path}", f"--staging={tmp_path}"],
            "none of the sources",
        ),
    ]:
        with pytest.raises(SystemExit, match="1"):
            main(command)
        assert message in capsys.readouterr().err


def test_query_writes_report_to_parquet(spark, staging, tmp_path):
    main(["query", "revenue_by_year_category", staging, f"--output={tmp_path}/report"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (2020, "Cola", 1, 10, 20, 15, 12)
    ]


def test_query_accepts_parameters(staging, capsys):
    main(["query", "trace_invoice", staging, "--set", "invoice=1"])
    assert "Sis nuevo" in capsys.readouterr().out


def test_sql_can_query_every_view(spark, staging, tmp_path):
    count_queries = [
        f"SELECT '{view}' AS view, count(*) AS n FROM {view}" for view in VIEWS
    ]
    main(
        [
            "sql",
            " UNION ALL ".join(count_queries),
            staging,
            f"--output={tmp_path}/counts",
        ]
    )
    expected = dict.fromkeys(VIEWS, 1) | {"age_bands": 6, "employee_master": 0}
    assert (
        dict(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts"))) == expected
    )


def test_stream_processes_pending_inbox_files(spark, staging, tmp_path, capsys):
    write_rows(tmp_path / "stock" / "1.parquet", "stock", [("01", "03/05/2020", "4")])
    command = [
        "stream",
        "stock_readings",
        f"--inbox={tmp_path}",
        f"--store={tmp_path}/store",
    ]
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "needs a staging folder" in capsys.readouterr().err
    main([*command, staging])
    stored = Store(spark, f"{tmp_path}/store").read("stock_readings")
    assert collect_sorted_rows(stored) == [
        (1, ts("2020-03-05").date(), 4, ts("2020-01-01"))
    ]


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Each product's last reading of each month." in capsys.readouterr().out


def test_jdbc_sources_read_secrets_from_environment(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("BILLING_PASSWORD", "made-up")
    jdbc_config = {
        "url": "jdbc:none:",
        "table": "t",
        "properties": {"password": "$BILLING_PASSWORD"},
    }
    (tmp_path / "sources.json").write_text(json.dumps({"prices": jdbc_config}))
    extract = read_source_config(str(tmp_path / "sources.json"))["prices"]
    assert extract.database.properties == {"password": "made-up"}
    assert "made-up" not in repr(extract)


def test_merge_combines_batches_into_sale_lines(spark, staging, tmp_path):
    data_dir = write_tables(tmp_path, **DUMPS)
    for batch_id, name in [
        (2, "billing_detail"),
        (1, "billing"),
        (2, "billing_detail"),
    ]:
        config_path = write_json(
            tmp_path / "delivery.json", {name: f"{data_dir}/{name}.parquet"}
        )
        main(
            [
                "merge",
                f"--sources={config_path}",
                staging,
                f"--store={data_dir}/s",
                f"--number={batch_id}",
            ]
        )
    lines = Store(spark, f"{data_dir}/s").read("discounted_lines")
    assert collect_sorted_rows(lines.select("billing_id", "gross_amount")) == [
        (1, 15),
        (2, 148.5),
    ]


def test_stores_changes_since_previous_load(spark, staging, tmp_path):
    previous_dir = write_tables(tmp_path, **DUMPS)
    main(
        [
            "changes",
            f"--previous={previous_dir}",
            staging,
            f"--store={tmp_path}/changes",
        ]
    )
    change_store = Store(spark, f"{tmp_path}/changes")
    assert collect_sorted_rows(change_store.read("billing")) == [
        (*DUMPS["billing"][1], 1, 0)
    ]
    assert collect_sorted_rows(change_store.read("products")) == [
        ("01", "Cola", "2 liter", 0, 1)
    ]
