"""Test column expressions on hand-picked values."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinelake.functions import csv_fields, dates, payloads, text
from cinelake.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME, make_struct
from cinelake.sources.tables import literal_table
from cinelake.steps import queries
from tests.support import ask, collect_sorted_rows


def assert_maps(spark, expression, cases, data_type=TEXT):
    input_df = literal_table(
        spark, [(value,) for value in cases], make_struct(value=data_type)
    )
    assert dict(input_df.select("value", expression).collect()) == cases


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid_dates = [
        None,
        "",
        "2019",
        "2019-9-1",
        "2019-02-30",
        " 2019-02-03",
        "2019-02-03\n",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        dates.parse_date(F.col("value")),
        {"1874-12-09": date(1874, 12, 9)} | dict.fromkeys(invalid_dates),
    )


def test_calendar_parts_use_calendar_year_with_iso_week(spark):
    cases = {
        -1: [1969, 12, 31, 23, 1, 4],
        0: [1970, 1, 1, 0, 1, 5],
        1451606400: [2016, 1, 1, 0, 53, 6],
        1456790399: [2016, 2, 29, 23, 9, 2],
        1546128000: [2018, 12, 30, 0, 52, 1],
        1546214400: [2018, 12, 31, 0, 1, 2],
    }
    assert_maps(
        spark, F.array(*dates.calendar_parts(F.col("value")).values()), cases, LONG
    )


def test_calendar_parts_use_given_time_zone(spark):
    parts = F.array(*dates.calendar_parts(F.col("value"), "Asia/Tokyo").values())
    assert_maps(spark, parts, {1456790399: [2016, 3, 1, 8, 9, 3]}, LONG)


def test_timestamps_are_unaffected_by_session_dst_gap(spark):
    assert_maps(
        spark,
        dates.format_epoch(F.col("value")),
        {1710037805: "2024-03-10 02:30:05", None: None},
        LONG,
    )
    truncation_cases = {
        datetime(2024, 3, 10, 2, 30, 19, 999999): datetime(2024, 3, 10, 2)
    }
    assert_maps(spark, dates.hour_start(F.col("value")), truncation_cases, TIME)


def test_titles_match_ignores_parenthesized_suffixes(spark):
    matching_titles = ["A+b", "A+b (1999)", "A+b (Other) (1999)  ", "A+b ()"]
    mismatched_titles = [
        None,
        "AAb",
        "a+b",
        "A+b(1999)",
        "A+b  (1999)",
        "A+b ((1999))",
        "A+b (1999)\n",
        "A+b 2 (1999)",
    ]
    cases = dict.fromkeys(matching_titles, True) | dict.fromkeys(
        mismatched_titles, False
    )
    assert_maps(spark, text.titles_match(F.col("value"), F.lit("A+b")), cases)


def test_tokens_are_unicode_alphanumeric_sequences(spark):
    assert_maps(
        spark,
        text.tokens(F.col("value")),
        {"Ёлка-2, l'Été_🎬ホメ": ["ёлка", "2", "l", "été", "ホメ"], "?!": []},
    )


def test_csv_lines_are_split_strictly(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"The ""Big"", One",x\\': ['The "Big", One', "x\\"],
        '"",""""': ["", '"'],
        '"' + 'long ""' * 20_000 + '"': ['long "' * 20_000],
    }
    assert_maps(
        spark,
        csv_fields.split_fields(F.col("value")),
        cases | dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"']),
    )


def test_json_fields_with_wrong_type_are_null_at_any_depth(spark):
    schema = make_struct(
        **{
            "it's": BOOLEAN,
            "grid": ArrayType(ArrayType(DOUBLE)),
            "inner": make_struct(n=LONG),
        }
    )
    content = """{"it's": true, "grid": [[1, "2", 0.5], 7], "inner": {"n": 1.0}}"""
    payload_df = payloads.with_payload(
        literal_table(spark, [(content,)], make_struct(content=TEXT)), "content"
    )
    assert payload_df.select(payloads.members(schema)).first() == (
        True,
        [[1.0, None, 0.5], None],
        (None,),
    )


def test_json_lines_contain_full_payload_and_fetch_timestamp(spark, odd_dir):
    expected = [
        (
            day,
            json.dumps(
                {"_fetched_at": fetched_at.isoformat(timespec="microseconds")}
                | json.loads(payload)
            ),
        )
        for day, fetched_at, payload in ask(
            odd_dir,
            "SELECT day, ts, payload FROM json_payloads WHERE payload IS NOT NULL",
        )
    ]
    lines = collect_sorted_rows(queries.serialize_json(spark, odd_dir))
    assert not any("\n" in line or "\r" in line for _, line in lines)
    assert sorted((day, json.dumps(json.loads(line))) for day, line in lines) == sorted(
        expected
    )


def test_timestamped_json_lines_preserve_payload_sort_order(spark):
    whitespace = ["", " ", "\t", "\n", "\r", "\r\n", "\t ", "\t\t"]
    raw_payloads = sorted(
        {
            f'{before}{{{after}"id":{n}}}'
            for before in whitespace
            for after in whitespace
            for n in (1, 2)
        }
    )
    input_df = literal_table(
        spark,
        [(value, datetime(2024, 1, 1)) for value in raw_payloads],
        make_struct(value=TEXT, ts=TIME),
    )
    lines_by_payload = dict(
        input_df.select(
            "value", payloads.to_timestamped_json_line(F.col("value"), F.col("ts"))
        ).collect()
    )
    assert sorted(reversed(raw_payloads), key=lines_by_payload.get) == raw_payloads
