"""Tests for parsing and loading landed files. All malformed lines here are synthetic."""

import csv
import io
import json
import random
from decimal import Decimal

import pytest

from tests.building import (
    parse_ts,
    list_data_files,
    day,
    write_parquet_file,
    write_text_file,
    make_df,
    make_inbox_lines,
)
from tests.comparison import assert_rows_equal
from tillhouse import schemas
from tillhouse.ingest import jobs, loader, records
from tillhouse.ingest.detection import infer_daily_json_schemas
from tillhouse.ingest.loader import BronzeLoader, TableNotEmptyError
from tillhouse.sources.landing import read_numbered_lines

CATALOG_HEADER = ",".join(schemas.CATALOG_SNAPSHOTS)

# Per data type: valid JSON literals mapped to their parsed values, then invalid literals.
JSON_VALUES = {
    "string": ({'" \\u00e9\\""': ' é"', '""': ""}, ["7", "true", "{}", '["a"]']),
    "bigint": (
        {"-0": 0, str(2**63 - 1): 2**63 - 1},
        [str(2**63), "2.0", "1e3", '"2"', "true"],
    ),
    schemas.MONEY_TYPE: (
        {
            "2.675": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "15e-1": Decimal("1.5"),
            "3": 3,
        },
        ["9999999999999999.995", "1e999", '"1.5"', "false"],
    ),
    "date": (
        {'"2024-02-29"': day("02-29")},
        ['"2023-02-29"', '"2024-5-1"', '"2024-05-01\\n"'],
    ),
    "timestamp": (
        {
            '"2024-05-01T01:00:00+02:00"': parse_ts("04-30 23:00"),
            '"2024-05-01T01:00Z"': parse_ts("05-01 01:00"),
            '"2024-05-01T01:00:00.5-0030"': parse_ts("05-01 01:30:00.5"),
        },
        [
            '"2024-05-01T01:00:00"',
            '"2024-05-01"',
            '"2024-05-01T25:00:00Z"',
            "1714521600",
        ],
    ),
}


def make_lines_df(spark, lines):
    return make_df(spark, schemas.INBOX_LINES, make_inbox_lines("file", "05-01", lines))


def make_event_line(event_id):
    return json.dumps({"event_id": event_id, "load_day": "2024-05-01"})


@pytest.mark.parametrize("data_type", JSON_VALUES)
def test_json_fields_must_match_declared_type(spark, data_type):
    valid_values, invalid_values = JSON_VALUES[data_type]
    outcomes = {
        text: (value, None) for text, value in (valid_values | {"null": None}).items()
    }
    outcomes |= dict.fromkeys(invalid_values, (None, "bad_type"))
    expected = [(f'{{"x": {text}}}', *outcome) for text, outcome in outcomes.items()]
    lines_df = make_lines_df(spark, [row[0] for row in expected])
    parsed_df = records.parse_json_records(lines_df, {"x": data_type})
    assert_rows_equal(parsed_df.select("raw_line", "x", "reason"), expected)


def test_rejects_timestamps_out_of_range_after_utc_conversion(spark):
    reasons = {
        "0001-01-01T00:00:00Z": None,
        "0001-01-01T00:00:00+01:00": "bad_type",
        "9999-12-31T23:00:00+01:00": None,
        "9999-12-31T23:00:00-05:00": "bad_type",
    }
    lines_df = make_lines_df(
        spark, [json.dumps({"event_id": ts, "ts": ts}) for ts in reasons]
    )
    assert_rows_equal(
        records.parse_event_records(lines_df).select("event_id", "reason"),
        list(reasons.items()),
    )


def test_line_must_be_exactly_one_json_object(spark):
    valid = {
        ' {"x":1}\t': 1,
        '{"x": 1, "x": 2}': 2,
        '{"X": "a", "y": {"x": 1}}': None,
        "{}": None,
    }
    malformed = [
        '{"x":1} y',
        '{"x":1}{}',
        '{"x":1},{}',
        '{"x":1},0]',
        '{"x":1}]',
        "{'x':1}",
        "1",
    ]
    malformed += [
        '{"x":NaN}',
        '{"x":01}',
        '{"x":1,}',
        '[{"x":1}]',
        '"{}"',
        "null",
        "\t",
    ]
    parsed_df = records.parse_json_records(
        make_lines_df(spark, [*valid, *malformed, "", " "]), {"x": "bigint"}
    )
    expected = [(line, value, None) for line, value in valid.items()]
    expected += [(line, None, "not_object") for line in malformed]
    assert_rows_equal(parsed_df.select("raw_line", "x", "reason"), expected)


def test_csv_fields_round_trip(spark):
    rng, tokens = random.Random(1), [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "#",
        "a",
        "軽",
        "\t",
        "x" * 4000,
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc"]
        for _ in range(400)
    ]
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
    lines_df = make_lines_df(spark, ["a,b,c", *buffer.getvalue().splitlines()])
    parsed_df = records.parse_csv_records(lines_df, dict.fromkeys("abc", "string"))
    expected = [(*(field or None for field in row), None) for row in rows]
    assert_rows_equal(parsed_df.select(*"abc", "reason"), expected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, override):
    override({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [str(number) if number % 7 else "" for number in range(1, 400)]
    file_name = "rates [2024-05-03] 100%+.csv"
    write_text_file(tmp_path / file_name, lines, line_end="\r\n")
    assert_rows_equal(
        read_numbered_lines(spark, [str(tmp_path / file_name)]),
        make_inbox_lines(file_name, "05-03", lines),
    )


def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(loader, "MAX_FILES_PER_LOAD", 2)
    feed_dir = tmp_path / "landing" / "web_events"
    bronze_loader = BronzeLoader(
        warehouse, loader.WEB_EVENTS_FORMAT, str(feed_dir.parent)
    )
    write_text_file(
        feed_dir / "c.jsonl", [make_event_line("c"), make_event_line("c"), "", "junk"]
    )
    bronze_loader.write_rows(bronze_loader.new_files(), bronze_loader.next_load_id())

    write_text_file(feed_dir / "a.jsonl", [make_event_line("a")])
    write_text_file(feed_dir / "b.jsonl", [" "])
    assert bronze_loader.run(if_empty=True) == 3
    files = list_data_files(bronze_loader.tables["web_events"])
    assert (
        bronze_loader.run() == 0
        and list_data_files(bronze_loader.tables["web_events"]) == files
    )

    expected_counts = [("a.jsonl", 1, 1, 0), ("b.jsonl", 1, 0, 0), ("c.jsonl", 4, 2, 1)]
    assert_rows_equal(bronze_loader.line_balance(), expected_counts)
    assert_rows_equal(
        bronze_loader.quarantine.read().select("raw_line", "reason"),
        [("junk", "not_object")],
    )
    base_df = bronze_loader.tables["web_events_base"].read()
    assert base_df.count() == 3 and "load_day" not in base_df.columns

    write_text_file(feed_dir / "d.jsonl", [make_event_line("d")])
    with pytest.raises(TableNotEmptyError):
        bronze_loader.run(if_empty=True)


def test_loads_mixed_parquet_and_csv_snapshots(warehouse, tmp_path):
    feed_dir = tmp_path / "landing" / "catalog"
    rows = [("A", "", None, cost, True, "2024-05-01") for cost in (2.675, float("nan"))]
    write_parquet_file(
        feed_dir, records.CATALOG_PARQUET_SCHEMA, rows, "products_2024-05-01.parquet"
    )
    write_text_file(
        feed_dir / "products_2024-05-02.csv",
        [CATALOG_HEADER, 'B,"a, b",,,False,', "B,x"],
    )
    bronze_loader = BronzeLoader(warehouse, loader.CATALOG_FORMAT, str(feed_dir.parent))
    bronze_loader.run()

    expected = [
        ("A", "", None, Decimal("2.68"), True, day("05-01"), "parquet"),
        ("B", "a, b", None, None, False, None, "csv"),
    ]
    assert_rows_equal(bronze_loader.rows(), expected)
    rejected_df = bronze_loader.quarantine.read().select("file_day", "reason")
    assert_rows_equal(
        rejected_df, [(day("05-01"), "bad_type"), (day("05-02"), "bad_fields")]
    )


def test_invalid_lines_from_files_are_quarantined_unchanged(spark, tmp_path, warehouse):
    lines = ["", '  {"table": "orders", "order_id": 1}']
    write_text_file(tmp_path / "inbox_opdb" / "a.jsonl", lines)
    write_text_file(tmp_path / "inbox_web_events" / "b.jsonl", [make_event_line("e1")])
    expected = [
        ("opdb", "a.jsonl", 2, "missing_key"),
        ("web_events", "b.jsonl", 1, "unknown_kind"),
    ]
    assert_rows_equal(
        jobs.validate_feed_records(spark, str(tmp_path), warehouse.root), expected
    )
    quarantine_df = spark.read.parquet(warehouse.path("quarantine/offending_lines"))
    assert_rows_equal(
        quarantine_df.select("raw_line"), [(lines[1],), (make_event_line("e1"),)]
    )


def test_schema_inference_picks_narrowest_compatible_type(spark):
    values = {
        "integer": ["1", "9" * 25],
        "float": ["1", "2.0"],
        "string": ['"2024-05-01"', '"2024-05-01T00:00:00Z"'],
        "array": ["[]", "[{}]"],
    }
    lines = [
        f'{{"{name}": {value}, "empty": null}}'
        for name in values
        for value in values[name]
    ]
    inferred_df = infer_daily_json_schemas({"feed": make_lines_df(spark, lines)})
    assert_rows_equal(
        inferred_df.select("field", "data_type", "filled"), [(n, n, 2) for n in values]
    )


def test_detects_json_csv_and_parquet_schemas(spark, tmp_path):
    write_text_file(
        tmp_path / "a.jsonl", ['{"n": 1}', '{"ts": "2024-05-01T00:00:00Z"}']
    )
    write_text_file(tmp_path / "a.csv", ["date,eur_usd", "2024-05-01,1.08"])
    write_parquet_file(tmp_path, {"sku": "string"}, [("A",)])
    write_parquet_file(tmp_path, {"cost": "double"}, [(1.0,)])
    expected = {
        "json": {"n": "bigint", "ts": "timestamp"},
        "csv": {"date": "date", "eur_usd": "double"},
        "parquet": {"sku": "string", "cost": "double"},
    }
    for file_format, schema in expected.items():
        assert (
            dict(jobs.detect_file_schema(spark, str(tmp_path), file_format).collect())
            == schema
        )


def test_schema_evolution_adds_columns_without_rewriting_existing_files(
    spark, tmp_path, warehouse
):
    def load_events(day_number, *events):
        path = (
            tmp_path / "landing" / "web_events" / f"events_2024-05-0{day_number}.jsonl"
        )
        write_text_file(path, list(map(json.dumps, events)))
        return jobs.evolve_bronze_schema(
            spark, str(tmp_path / "landing"), warehouse.root
        )

    load_events(
        1,
        {"event_id": "a", "screen": {"w": 1}, "unset": None},
        {"event_id": 7, "rejected": 1},
    )
    table = loader.get_bronze_tables(warehouse)["web_events"]
    files_before = list_data_files(table)
    extended_event = {
        "event_id": "b",
        "screen": {"h": 2},
        "odd.name": [1.5],
        "TS": 1,
        "Screen": 3,
    }
    evolved_df = load_events(2, extended_event, {"event_id": "c", "screen": "none"})
    assert evolved_df.columns[7:] == ["screen", "odd.name"]
    expected = [("a", 1, None, None), ("b", None, 2, [1.5]), ("c", None, None, None)]
    assert_rows_equal(
        evolved_df.select("event_id", "screen.w", "screen.h", "`odd.name`"), expected
    )
    assert files_before < list_data_files(table)
