"""Test reading and loading GTFS files from a folder. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
from random import Random

import pytest

from signalbox.jobs.delivery_load import FOREIGN_KEY_AUDIT
from signalbox.jobs.folder_load import load_feed_folder
from signalbox.schemas import FEED_TABLES
from signalbox.sources.feed_csv import parse_typed_table
from signalbox.sources.feed_folder import read_feed_file, scan_optional_file
from tests.brute_force import File
from tests.messy import BOM, generate_feed_file
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_dataframe,
    sorted_rows,
    settings,
)

STOPS = FEED_TABLES["stops"]
TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 400,
    "spark.sql.files.openCostInBytes": 1,
}

CONTENTS = {
    "plain": f'{BOM}"stop_name",stop_id,stop_lat\r\n"Liège, ""G""",007,north\r\n\r\n#a\\,NULL\r\n"",""""," 1",x\r\n,,',
    "line breaks": 'stop_id,stop_desc,stop_name\n1,"a\n\n""b""\n","\nc,\r\nd"\n2,"\n",e\n',
    "long field": 'stop_id,stop_desc\n1,"' + 'line ""x""\n' * 500 + '"\n2,short\n',
    "header repeated": "stop_id,stop_name\n1,a\nstop_id,stop_name\n",
    "leading empty lines": "\n\r\nstop_id\n1\n",
    "mark on its own line": f"{BOM}\nstop_id\n1\n",
    "only spaces": "stop_id,stop_name\n \t\n1,a\n",
    "quoted carriage return": 'stop_id,stop_name\n1,"a\rb"\n',
    "quote inside a bare field": 'stop_id,stop_name,stop_desc\n1,5" gauge,x\n2,b,"c\nd"\n',
    "padding after a quote": 'stop_id,stop_name\n"1" ,"a, b"\t\n',
    "one inch mark": 'stop_id,stop_name\n0,Gauge 12"\n' + "1,b\n" * 300,
    "two inch marks": 'stop_id,stop_name\n0,Gauge 12"\n'
    + "1,b\n" * 300
    + '2,Gauge 5"\n',
    "inch marks and a line break": 'stop_id,stop_name\n0,12",x\n'
    + "1,b\n" * 300
    + '2,5"\n3,"c\nd"\n',
    "padding and a line break": 'stop_id,stop_name,stop_desc\n1,"Gare, Nord" ,x\n2,"c\nd"\n',
    "line break in the header": '"odd\nname",stop_id\nx,1\n',
    "header only": "stop_id",
    "empty": "",
}


def write(folder, **contents) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.txt").write_bytes(content.encode())
    return str(folder)


@pytest.mark.parametrize("case", CONTENTS)
def test_file_and_delivery_parsers_match_python_csv_module(spark, tmp_path, case):
    expected = [tuple(row.values()) for row in File("stops", CONTENTS[case]).typed]
    with settings(spark, TINY_SPLITS):
        assert_same_rows(
            scan_optional_file(spark, write(tmp_path, stops=CONTENTS[case]), STOPS),
            expected,
        )
    delivery = make_dataframe(
        spark,
        "feed_files",
        "delivery_id file_name content",
        [(1, "stops.txt", CONTENTS[case])],
    )
    assert_same_rows(parse_typed_table(delivery, "stops").drop("delivery_id"), expected)


def test_records_are_preserved_across_split_boundaries(spark, tmp_path):
    content = generate_feed_file(Random(1), STOPS, flaw_rate=0.05, nb_records=120)
    with settings(spark, TINY_SPLITS):
        df = scan_optional_file(spark, write(tmp_path, stops=content), STOPS)
        assert_same_rows(
            df, [tuple(row.values()) for row in File("stops", content).typed]
        )


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips(spark, tmp_path, quoting, line_breaks):
    rng, buffer = Random(2), io.StringIO()
    alphabet = '"",,\\\'# \t\0\x1a\x85aé\N{LINE SEPARATOR}\N{TRAIN}' + BOM + line_breaks
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(5000)
    ]
    csv.writer(buffer, quoting=quoting).writerows([STOPS.columns[:3], *rows])
    expected = [tuple(value.strip() or None for value in row) for row in rows]

    file_df = scan_optional_file(spark, write(tmp_path, stops=buffer.getvalue()), STOPS)
    delivery = make_dataframe(
        spark,
        "feed_files",
        "delivery_id file_name content",
        [(1, "stops.txt", buffer.getvalue())],
    )
    for df in (parse_typed_table(delivery, "stops"), file_df):
        assert_same_rows(df.select(STOPS.columns[:3]), expected)


def test_multi_megabyte_field_is_not_truncated(spark):
    content = 'stop_id,stop_desc\n1,"' + 'ab""\n' * 600_000 + 'end"\n'
    delivery = make_dataframe(
        spark,
        "feed_files",
        "delivery_id file_name content",
        [(1, "stops.txt", content)],
    )
    assert (
        parse_typed_table(delivery, "stops").first().stop_desc
        == 'ab"\n' * 600_000 + "end"
    )


def test_plain_file_is_read_in_parallel_without_a_shuffle(spark, tmp_path):
    folder = write(
        tmp_path,
        stops="stop_id,stop_name\n" + "".join(f'{n},"a, b"\n' for n in range(300)),
    )
    with settings(spark, TINY_SPLITS):
        df = scan_optional_file(spark, folder, STOPS)
        assert df.rdd.getNumPartitions() > 4
        assert "Exchange" not in executed_plan(df)
        assert df.count() == 300


def test_part_files_must_have_matching_headers(spark, tmp_path):
    folder = write(
        tmp_path, one="stop_id,stop_name\n1,a\n", two="stop_id,stop_name\n2,b\n"
    )
    assert sorted_rows(read_feed_file(spark, folder, STOPS).select("stop_id")) == [
        ("1",),
        ("2",),
    ]
    write(tmp_path, three="stop_name,stop_id\nc,3\n")
    with pytest.raises(Exception, match="header differs"):
        read_feed_file(spark, folder, STOPS).collect()


@pytest.mark.parametrize("splits", [{}, TINY_SPLITS], ids=["one split", "many splits"])
def test_unterminated_quote_does_not_drop_records(spark, tmp_path, splits):
    folder = write(tmp_path, stops='stop_id,stop_name\n0,"a\n' + '1,""\n' * 500)
    with settings(spark, splits):
        df = scan_optional_file(spark, folder, STOPS).select("stop_id", "stop_name")
        assert sorted_rows(df) == [("0", '"a')] + [("1", None)] * 500


@pytest.mark.parametrize("splits", [{}, TINY_SPLITS], ids=["one split", "many splits"])
def test_file_and_delivery_parsers_agree_on_malformed_quoting(spark, tmp_path, splits):
    tokens = Random(3).choices(['"', '"', ",", "\n", "\r\n", "a", " "], k=4000)
    content = "stop_id,stop_name,stop_desc\n" + "".join(tokens)
    delivery = make_dataframe(
        spark,
        "feed_files",
        "delivery_id file_name content",
        [(1, "stops.txt", content)],
    )
    with settings(spark, splits):
        file_df = scan_optional_file(spark, write(tmp_path, stops=content), STOPS)
        assert_same_rows(
            file_df, parse_typed_table(delivery, "stops").drop("delivery_id")
        )


def test_missing_file_returns_empty_table_and_logs_warning(spark, tmp_path, caplog):
    df = scan_optional_file(spark, str(tmp_path), STOPS)
    assert (df.dtypes, df.count()) == (list(STOPS.types.items()), 0)
    assert "stops.txt is missing" in caplog.text


def test_missing_folder_raises_instead_of_emptying_the_store(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_feed_folder(store, str(tmp_path / "mistyped"))


def test_load_keeps_orphans_is_idempotent_and_stops_at_first_failed_file(
    store, tmp_path
):
    def load(**contents):
        report = load_feed_folder(store, write(tmp_path / "feed", **contents))
        return {name: tuple(outcome) for name, *outcome in report.collect()}

    first_report = load(
        stops="stop_id,parent_station\nP1,S9\n",
        trips="trip_id,route_id,service_id\nT1,R1,C1\n",
        transfers="transfer_type\n2\n2\n",
    )
    assert (first_report["stops"], first_report["transfers"]) == (
        ("loaded", 1, 2),
        ("loaded", 2, 2),
    )
    assert first_report["agency"] == ("missing", 0, 0)
    assert sorted_rows(store.read(FOREIGN_KEY_AUDIT).select("key_value")) == [
        ("C1",),
        ("R1",),
        ("S9",),
    ]
    assert load() == first_report

    for invalid_records in ("T2,R1,C1\n T2 ,R1,C1\n", "T2, ,C1\n"):
        report = load(
            stops="stop_id\nP2\n",
            trips="trip_id,route_id,service_id\n" + invalid_records,
        )
        assert [report[name] for name in ("stops", "trips", "transfers")] == [
            ("loaded", 1, 1),
            ("failed", 0, 0),
            ("not_reached", 0, 0),
        ]
        assert [store.read(name).first()[0] for name in ("stops", "trips")] == [
            "P2",
            "T1",
        ]
