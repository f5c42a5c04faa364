"""Tests for CSV and JSON I/O, file-based pipeline runs and the CLI. File contents are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql, select
from tidytill.functions.text import MISSING_TOKENS
from tidytill.plans import analysis, jobs
from tidytill.plans.cleaning import RAW_FILES, read_cleaning_log, run_cleaning
from tidytill.plans.dashboard import build_dashboard
from tidytill.plans.outputs import OUTPUTS, OutputFolder
from tidytill.plans.publishing import publish_reports
from tidytill.schemas import RAW_PRODUCTS, REPORTS
from tidytill.shop import Shop
from tidytill.sources.errors import InputError
from tidytill.sources.text_files import read_validated_csv, csv_scan, csv_sink
from tidytill.sql_definitions import get_definition

TINY_FILES = {
    "customers": "customer_id,name,email,region,signup_date\nC1,Ann,,,2024-01-01\nC1,Old,old@post.example,West,soon\n",
    "orders": (
        "order_id,customer_id,product,amount,order_date,status\nO1,C1,Mug,4,2024-02-01,done\nO2,C1,Mug,,x,\n,,,,,\n"
    ),
    "products": "product_id,product_name,category,unit_price\nP1,Mug,Kitchen,4\n",
}


def write_files(output_dir: Path, contents: dict[str, str | None]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, text in contents.items():
        if text is not None:
            (output_dir / f"{name}.csv").write_bytes(text.encode())
    return str(output_dir)


def read_records_from_disk(table_dir: Path) -> list[dict[str, str]]:
    records = []
    for part_file in sorted(table_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, strict=True)
    return records


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}unit_price,note,category,product_name,product_id"
    text = f'{header}\r\n 2.5 ,x,," a ""b"",\nc",P1\r\nfree,x\r\n'
    path = f"{write_files(tmp_path, {'products': text})}/products.csv"
    assert_rows(
        csv_scan(spark, path, RAW_PRODUCTS),
        [("P1", ' a "b",\nc', None, 2.5), (None,) * 4],
    )
    write_files(tmp_path, {"products": f"{text}1,2,3,4,5,6"})
    with pytest.raises(
        InputError, match="products.csv has more fields than the header in record 4"
    ):
        csv_scan(spark, path, RAW_PRODUCTS)


def test_rejects_part_files_with_mismatched_column_order(spark, tmp_path):
    part_files = {
        "a": TINY_FILES["products"],
        "b": "product_name,product_id,category,unit_price\nRug,P2,Floor,9\n",
    }
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, write_files(tmp_path, part_files), RAW_PRODUCTS).collect()


@pytest.mark.parametrize("last_name", ["Rug, red", "Rug\nred"])
def test_large_csv_is_partitioned_even_with_multiline_values(
    spark, tmp_path, configure, last_name
):
    rows = [(f"P{i}", 'Mug 5", "tall"', "Kitchen", 4.0) for i in range(500)] + [
        ("P", last_name, None, None)
    ]
    with (tmp_path / "products.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows([RAW_PRODUCTS.names, *rows])
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    products_df = csv_scan(spark, str(tmp_path / "products.csv"), RAW_PRODUCTS)
    assert_rows(products_df, rows)
    assert products_df.rdd.getNumPartitions() > 1


def test_parquet_read_error_names_missing_file_or_column(spark, tmp_path):
    shop = Shop(spark, str(tmp_path))
    with pytest.raises(InputError, match="raw_products.parquet does not exist"):
        shop.read("raw_products")
    renamed_df = create_df(
        spark, [("P1", "Mug", "Kitchen", 4.0)], RAW_PRODUCTS
    ).withColumnRenamed("unit_price", "price")
    renamed_df.write.parquet(str(tmp_path / "raw_products.parquet"))
    with pytest.raises(InputError, match="raw_products.parquet lacks .* unit_price"):
        shop.read("raw_products")


def test_header_only_csv_requires_allow_empty(spark, tmp_path):
    path = f"{write_files(tmp_path, {'products': ','.join(RAW_PRODUCTS.names)})}/products.csv"
    assert read_validated_csv(spark, path, RAW_PRODUCTS, allow_empty=True).count() == 0
    with pytest.raises(InputError, match="products.csv has no rows"):
        read_validated_csv(spark, path, RAW_PRODUCTS)


def test_csv_sink_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    csv_sink(
        create_df(spark, [("old", 1)], "name string, size int"), str(tmp_path), "table"
    )
    assert_rows(
        csv_sink(
            create_df(spark, [("new", 2)], "name string, size int"),
            str(tmp_path),
            "table",
        ),
        [("new", 2)],
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_round_trip_preserves_edge_case_text(spark, awkward_shop, tmp_path):
    raw_rows = collect_sorted_rows(run_sql(awkward_shop, "FROM raw_customers"))
    jobs.customer_csv_round_trip(spark, awkward_shop, str(tmp_path))
    round_trip_df = jobs.customer_csv_round_trip(spark, awkward_shop, str(tmp_path))
    assert_rows(
        round_trip_df,
        [
            [None if value in MISSING_TOKENS else value for value in row]
            for row in raw_rows
        ],
    )
    rows_on_disk = [
        record.values() for record in read_records_from_disk(tmp_path / "customers.csv")
    ]
    assert_rows(rows_on_disk, [[value or "" for value in row] for row in raw_rows])


def test_end_to_end_csv_pipeline_matches_sql_definitions(spark, awkward_shop, tmp_path):
    raw_dir = str(tmp_path / "raw")
    out_dir = tmp_path / "processed"
    for name in RAW_FILES:
        csv_sink(
            Shop(spark, awkward_shop).read(f"raw_{name}").repartition(3), raw_dir, name
        )
    assert analysis.run_end_to_end(spark, raw_dir, str(out_dir)) == list(OUTPUTS)
    for name, definition_name in zip(
        OUTPUTS, ["clean_customers", "clean_orders", *REPORTS], strict=True
    ):
        assert_rows(
            OutputFolder(spark, str(out_dir)).read(name),
            run_sql(awkward_shop, get_definition(definition_name)),
        )
    months = [
        record["order_year_month"]
        for record in read_records_from_disk(out_dir / "monthly_revenue.csv")
    ]
    spend_totals = [
        float(record["total_spend"])
        for record in read_records_from_disk(out_dir / "top_customers.csv")
    ]
    assert months == sorted(months) and spend_totals == sorted(
        spend_totals, reverse=True
    )


def test_cleaning_reports_data_quality_metrics(spark, tmp_path):
    cleaned = run_cleaning(
        spark, write_files(tmp_path, TINY_FILES), str(tmp_path / "new" / "folder")
    )
    expected_customer_counts = {
        "rows_before": 2,
        "duplicates_removed": 1,
        "invalid_emails": 1,
        "unreadable_dates": 1,
    }
    expected_order_counts = {
        "rows_before": 3,
        "dropped_keyless": 1,
        "amount_nulls_before": 2,
        "amounts_filled": 1,
        "unreadable_dates": 1,
    }
    assert expected_customer_counts.items() <= cleaned["customers_clean"].counts.items()
    assert expected_order_counts.items() <= cleaned["orders_clean"].counts.items()

    outputs = OutputFolder(spark, str(tmp_path / "new" / "folder"))
    assert_rows(outputs.read("customers_date_rejects"), [("customers", "C1", "soon")])
    assert_rows(outputs.read("orders_date_rejects"), [("orders", "O2", "x")])
    expected_subset = {
        ("customers", "unreadable_date", "soon", 1),
        ("customers", "nulls_after", "region", 0),
        ("orders", "nulls_before", "amount", 2),
        ("orders", "dropped_keyless", "all", 1),
    }
    log_entries = collect_sorted_rows(read_cleaning_log(spark, outputs.folder))
    assert (
        expected_subset <= set(log_entries) and len(log_entries) == 2 + 2 * 11 + 4 + 5
    )


def test_cleaning_header_only_exports_logs_zero_counts(spark, tmp_path):
    headers = {name: text.splitlines()[0] for name, text in TINY_FILES.items()}
    run_cleaning(spark, write_files(tmp_path, headers), str(tmp_path / "out"))
    assert [
        row.num_rows
        for row in read_cleaning_log(spark, str(tmp_path / "out")).collect()
    ] == [0] * 31


def test_dashboard_is_built_only_from_stored_outputs(spark, tmp_path):
    rows_by_table = {
        "orders_clean": "O1\nO2\nO3",
        "customers_clean": 'C1,"two\nlines"\nC2',
        "monthly_revenue": "2024-01,1.5\n2024-02,2\n2024-03,4",
        "top_customers": 'C2,Bo,West,9,false\nC1," Mar\nia ",East,5,true',
        "category_performance": "Home,0,,1",
    }
    contents = {
        name: f"{','.join(schema.names)}\n{rows_by_table.get(name, '')}"
        for name, schema in OUTPUTS.items()
    }
    out_dir = write_files(tmp_path, contents)
    files_before = sorted(tmp_path.rglob("*"))
    expected = {
        ("summary", "all"): {
            "total_orders": 3,
            "total_customers": 2,
            "total_revenue": 7.5,
            "active_months": 3,
        },
        ("revenue", "2024-02"): {"total_revenue": 2},
        ("customers", "C1", " Mar\nia ", "East"): {
            "row_position": 1,
            "total_spend": 5,
            "churned": 1,
        },
        ("categories", "Home"): {
            "total_revenue": 0,
            "avg_order_value": None,
            "num_orders": 1,
        },
    }
    actual = {}
    for panel, key, measure, value, *labels in build_dashboard(
        spark, out_dir, "2024-02", "2024-02", "MAR"
    ).collect():
        actual.setdefault((panel, key, *filter(None, labels)), {})[measure] = value
    assert actual == expected and sorted(tmp_path.rglob("*")) == files_before
    with pytest.raises(InputError, match="regional_analysis.csv is empty"):
        build_dashboard(spark, write_files(tmp_path, {"regional_analysis": ""}))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"orders": None}, "orders.csv does not exist"),
        ({"products": ""}, "products.csv is empty"),
        (
            {"customers": "customer_id,name,email,region,signup_date\n"},
            "customers.csv has no rows",
        ),
        (
            {"orders": "order_id,customer_id,product,order_date\nO1,C1,Mug,x\n"},
            "orders.csv lacks .* amount, status",
        ),
    ],
)
def test_invalid_input_is_reported_before_writing_output(
    spark, tmp_path, damage, message
):
    with pytest.raises(InputError, match=message):
        analysis.run_end_to_end(
            spark, write_files(tmp_path, TINY_FILES | damage), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_resume_rebuilds_only_incomplete_or_stale_outputs(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", TINY_FILES)
    out_dir = tmp_path / "out"
    outputs = OutputFolder(spark, str(out_dir))

    def resume() -> list[str]:
        return analysis.run_end_to_end(spark, raw_dir, str(out_dir), resume=True)

    run_cleaning(spark, raw_dir, str(out_dir))
    outputs.begin("monthly_revenue")
    write_files(
        out_dir / "monthly_revenue.csv",
        {"part-0": "order_year_month,total_revenue\n1999-01,1"},
    )
    with pytest.raises(InputError, match="monthly_revenue.csv is only partly written"):
        outputs.read("monthly_revenue")
    assert resume() == list(REPORTS)
    assert_rows(outputs.read("monthly_revenue"), [("2024-02", 4.0)])
    assert resume() == []

    write_files(out_dir / "top_customers.csv", {"part-stray": "customer_id\nC9\n"})
    assert resume() == ["top_customers"]
    write_files(
        tmp_path / "raw",
        {"orders": TINY_FILES["orders"] + "O3,C1,Mug,8,2024-03-01,done\n"},
    )
    assert resume() == ["orders_clean", *REPORTS]


def test_published_json_contains_report_rows_in_order(spark, awkward_shop, tmp_path):
    sort_orders = {
        "monthly_revenue": "order_year_month",
        "top_customers": "round(total_spend, 4) DESC, customer_id",
        "category_performance": "total_revenue DESC, category",
        "regional_analysis": "region",
    }
    published_rows = collect_sorted_rows(
        jobs.publish_report_json(spark, awkward_shop, str(tmp_path))
    )
    for name, order_by in sort_orders.items():
        ranked_rows = sorted(
            select(
                awkward_shop,
                name,
                f"SELECT row_number() OVER (ORDER BY {order_by}), * FROM {name}",
            )
        )
        expected = [
            (position, row[0], list(zip(REPORTS[name].names, row)))
            for position, *row in ranked_rows
        ]
        actual = [
            (*key, list(json.loads(text).items()))
            for report, *key, text in published_rows
            if report == name
        ]
        part_files = sorted((tmp_path / f"{name}.json").glob("part-*"))
        rows_on_disk = [
            list(json.loads(line).items())
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]
        assert actual == expected
        assert rows_on_disk == [record for _, _, record in expected]
    assert any('"avg_order_value":null' in text for *_, text in published_rows)


def test_publish_accepts_header_only_but_rejects_missing_or_empty_files(
    spark, tmp_path
):
    headers = {name: ",".join(schema.names) for name, schema in REPORTS.items()}
    for case_index, (content, message) in enumerate(
        [(None, "does not exist"), ("", "is empty")]
    ):
        reports_dir = write_files(
            tmp_path / str(case_index), headers | {"regional_analysis": content}
        )
        with pytest.raises(InputError, match=f"regional_analysis.csv {message}"):
            publish_reports(spark, reports_dir, str(tmp_path / "json"))
    assert not (tmp_path / "json").exists()
    assert (
        publish_reports(
            spark, write_files(tmp_path / "headers", headers), str(tmp_path / "json")
        ).count()
        == 0
    )
