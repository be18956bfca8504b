"""Test the full refresh: validation, failures, restarts and reruns."""

import json

import pytest

from tests.brute_force import answers
from tests.brute_force.world import ReferenceDataset, group_by_key
from tests.odd_rows import make_edge_case_rows
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    northward_points,
    to_path_json,
    make_trip_record,
)
from tripgrid import cli
from tripgrid.operators import hotspots
from tripgrid.plans.warehouse import Warehouse


@pytest.fixture
def inputs(spark, tmp_path):
    for table, rows in make_edge_case_rows().items():
        append_parquet_file(tmp_path / "in", table, rows)
    return str(tmp_path / "in")


def test_cli_refreshes_from_csv_files(spark, inputs, tmp_path):
    reference = ReferenceDataset(inputs)
    for name, lines in group_by_key(
        reference.table("trip_csv_lines"), lambda line: line["file_name"]
    ).items():
        file = tmp_path / "csv" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(line["line_text"] + "\n" for line in lines))
    path_options = {
        "csv-folder": "csv",
        "extract-folder": "cities",
        "output": "out",
        "result": "report",
    }
    cli.main(
        [
            "refresh-from-files",
            inputs,
            *(f"--{k}={tmp_path / v}" for k, v in path_options.items()),
        ]
    )

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")),
        answers.csv_control_totals(reference),
    )
    rejected_df = Warehouse(spark, tmp_path / "out")["rejected_lines"].read()
    expected = [
        record[1:3]
        for record in answers.parse_csv_records(reference)
        if record[2] != "loaded"
    ]
    assert_same_rows(rejected_df.select("line_no", "reason"), expected)


def test_cli_refreshes_from_downloads_only(spark, inputs, tmp_path, capsys):
    reference = ReferenceDataset(inputs)
    escaped_path = json.dumps(
        json.loads(to_path_json(northward_points(0, 1, 2))), indent=1
    ).replace('"', '""')
    csv_rows = [
        f'tall,"{escaped_path}",2024-06-03 10:00:00,2024-06-03 10:00:09',
        'cut,"{\n",,',
        "short,,",
    ]
    files = {
        f"maps/{file['file_path']}": file["body"]
        for file in reference.table("osm_files")
    }
    files["csv/trips.csv"] = "\r\n".join(["a header", *csv_rows])
    files["menu.json"] = json.dumps(
        {"groups": reference.table("city_groups")}, indent=1
    )
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    path_options = {
        "csv-folder": "csv",
        "download-folder": "maps",
        "menu": "menu.json",
        "output": "o[1]",
    }
    options = [
        f"--{option}={tmp_path / relative_path}"
        for option, relative_path in path_options.items()
    ]
    cli.main(["refresh-from-downloads", *options, f"--result={tmp_path}/report"])

    records = [("trips.csv", *answers.parse_csv_record(text)) for text in csv_rows]
    expected = answers.download_control_totals(
        reference, records, reference.table("osm_files")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)
    rejected_df = Warehouse(spark, tmp_path / "o[1]")["rejected_records"].read()
    reasons_df = rejected_df.select("line_text", "reason")
    assert_same_rows(reasons_df, zip(csv_rows[1:], ("bad_path", "bad_fields")))
    cli.main(["unused-folders", options[-1]])
    assert capsys.readouterr().out == ""
