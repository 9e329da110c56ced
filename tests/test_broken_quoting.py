"""Tests for malformed CSV quoting against a reference parser. Inputs are deliberately corrupt."""

import random
import re

import pytest

from tests.support import assert_rows_equal
from themeloom.runtime import session_settings
from themeloom.sources import exports, large_csv

HEADER = "Applicant ID,App Year,Motive\n"
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 4_000,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(params=["whole", "in_stretches"])
def read(request, spark, tmp_path, monkeypatch):
    """Return a function that parses texts as files, either whole or split across tasks."""
    if request.param == "in_stretches":
        monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 0)

    def parse(texts):
        (tmp_path / "training").mkdir()
        for index, text in enumerate(texts):
            (tmp_path / "training" / f"{index}.csv").write_bytes(text.encode())
        with session_settings(spark, SMALL_PARTITION_CONF):
            records_df = exports.parse_exports(
                exports.load_exports(spark, str(tmp_path))
            )
        result_df = records_df.filter("record IS NOT NULL OR status != 'ok'")
        return result_df.selectExpr(
            "int(split_part(file_name, '.', 1))", "record", "verdict", "status"
        )

    return parse


def walk(text, pos):
    """Parse the record at ``pos`` into (fields, end offset); the offset is None on bad quoting."""
    fields = []
    while True:
        start = pos
        while text.startswith('"', pos):
            if (pos := text.find('"', pos + 1) + 1) == 0:
                return fields, None
        while text[start] != '"' and not text.startswith((",", "\n", "\r\n"), pos):
            pos += 1
        if not text.startswith((",", "\n", "\r\n"), pos):
            return fields, None
        fields.append(text[start:pos])
        if text[pos] != ",":
            return fields, pos
        pos += 1


def reference_records(text):
    def looks_like_record_start(line):
        fields, end = walk(line, 0)
        has_numeric_keys = all(
            re.fullmatch('[0-9]+|"[0-9,]+"', field) for field in fields[:2]
        )
        return has_numeric_keys and len(fields) == (2 if end is None else 3)

    def has_false_closing_quote(start, end):
        line_start = text.rindex("\n", 0, end) + 1
        if line_start == start or not looks_like_record_start(
            text[line_start : text.index("\n", line_start) + 1]
        ):
            return False
        prefix, quoted, *rest = text[line_start - 1 :].split('"', 2)
        return prefix[-1] in ",\n" and rest and quoted and quoted[-1] not in ",\n"

    text, pos = text.removesuffix("\n") + "\n", len(HEADER)
    while pos < len(text):
        _, end = walk(text, pos)
        end = None if end is None or has_false_closing_quote(pos, end) else end
        next_pos = text.index("\n", pos if end is None else end) + 1
        while end is None and next_pos < len(text):
            if looks_like_record_start(
                line := text[next_pos : text.index("\n", next_pos) + 1]
            ):
                break
            next_pos += len(line)
        if record := text[pos : next_pos - 1].removesuffix("\r"):
            yield record
        pos = next_pos


def test_fuzzed_csv_splitting_matches_reference_parser(read):
    rng = random.Random(11)
    fragments = [
        "\n12,2021,",
        '\r\n7,"2,021",',
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "essay é",
        '"\n',
    ]
    texts = [HEADER + "".join(rng.choices(fragments, k=400)) for _ in range(20)]
    expected = [
        (n, record)
        for n, text in enumerate(texts)
        for record in reference_records(text)
    ]
    assert_rows_equal(read(texts).drop("verdict", "status"), expected)


def test_rejects_only_record_with_unclosed_quote(read):
    bad_essay = '"never closed,\nwith, two, commas\n\n12 is ""quoted"", too'
    texts = []
    expected = []
    layouts = [("{0},{1},{2}", "\n"), ("{2},{0},x,{1}", "\r\n"), ("{1},{2},{0}", "\n")]
    for layout, line_sep in layouts:
        for valid_essay in ("plain words", '"quoted, and\non two lines"'):
            records = [
                layout.format(n, 2021, bad_essay if n == 3 else valid_essay)
                for n in range(300)
            ]
            verdicts = ["ragged" if n == 3 else "good" for n in range(300)]
            expected += [(len(texts), *pair) for pair in zip(records, verdicts)]
            texts.append(
                line_sep.join([layout.format(*exports.EXPECTED_HEADERS), *records])
            )
    assert_rows_equal(read(texts).drop("status"), expected)


def test_later_opening_quote_does_not_terminate_unclosed_field(read):
    texts = []
    expected = []
    leading_records = ['1,2021,"never closed', "2,2021,plain", "3,2021,words"]
    for essay in (
        '"\nafter a break, in, two"',
        '", after a comma"',
        '"' + "\nline" * 2000 + '"',
    ):
        records = [*leading_records, f"4,2021,{essay}", '5,2021,"last"']
        expected += [
            (len(texts), record, "ragged" if "never" in record else "good")
            for record in records
        ]
        texts.append(HEADER + "\n".join(records))
    well_formed = ['1,2021,"my table:\n4,2021,"', '5,2021,"last"']
    expected += [(len(texts), record, "good") for record in well_formed]
    assert_rows_equal(
        read([*texts, HEADER + "\n".join(well_formed)]).drop("status"), expected
    )


def test_accepts_csv_in_quoted_field_and_rejects_malformed_header(read):
    multiline_record = '1,2021,"my table:\n' + "2,2020,row\n" * 500 + '"'
    bad_header_csv = 'Applicant ID,App Year,Motive,"Notes\n' + "1,2021,a,b\n" * 500
    expected = [(0, multiline_record, "good", "ok"), (1, None, None, "bad_header")]
    assert_rows_equal(read([HEADER + multiline_record, bad_header_csv]), expected)


@pytest.mark.parametrize("read", ["in_stretches"], indirect=True)
def test_enforces_max_record_size(read, monkeypatch):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 50)
    closed_past_limit = [
        '0,2021,"open',
        *(f"{n},2021,fine" for n in range(1, 5)),
        '5,2021,I grew 6"',
    ]
    no_next_record = ['0,2021,"open', *["no record here"] * 900]
    expected = [
        (0, line, "ragged" if "open" in line else "good") for line in closed_past_limit
    ]
    expected += [(1, line, "ragged") for line in no_next_record]
    texts = [HEADER + "\n".join(lines) for lines in (closed_past_limit, no_next_record)]
    assert_rows_equal(read(texts).drop("status"), expected)
