"""Tests for the registry file, landed log files and exported reports."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from siloweave.sinks.report import export_report, read_sheet
from siloweave.sources import registry
from tests.comparison import assert_same_rows, create_df, sort_rows
from tests.datasets import EDGE_CASE_TEXTS

# The hosts and passwords are dummy values.
REGISTRY_CSV = (
    "\ufeffconnect, installation_id, name, host, port, database, user, password, ssh_host\r\n"
    '1, 007, " north, ""new"" ", a.invalid, 3306, app, reader, made-up-1, gate.invalid\r\n'
    "1, 7, again, b.invalid, 3306, app, reader, made-up-2,\r\n"
    "01, 8, , c.invalid, 3306, app, reader, , \r\n"
    "\r\n"
    "1, 9.0, odd, d.invalid, 3306, app, reader, made-up-3,\r\n"
    "1, , short, e.invalid\r\n"
)
CELLS = st.none() | st.text() | st.text("\"\\,'=\r\n \0#a")


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_parses_and_validates_manually_edited_registry(spark, tmp_path, caplog):
    entries_df = registry.read_registry(
        spark, write(tmp_path / "sources.csv", REGISTRY_CSV)
    )
    assert sort_rows(registry.validate_entries(entries_df)) == [
        (1, 7, ' north, "new" ', ' north, "new" _007', True, "enabled"),
        (2, 7, "again", "again_7", False, "duplicate"),
        (3, 8, "Default", "Default_8", False, "disabled"),
        (4, None, "odd", "odd_9.0", False, "bad_id"),
        (5, None, "short", "short_0", False, "missing_field"),
    ]
    with caplog.at_level("INFO", "siloweave"):
        assert registry.get_enabled_source_ids(entries_df) == [7]
    assert "odd_9.0): bad_id" in caplog.text
    assert "made-up" not in f"{entries_df.collect()} {caplog.text}"


def test_required_and_optional_headers(spark, tmp_path):
    with pytest.raises(ValueError, match="password"):
        registry.read_registry(
            spark, write(tmp_path / "a.csv", "host,port,user\nh,1,u\n")
        )
    path = write(
        tmp_path / "b.csv", "installation_id,host,port,user,password\n1,h,1,u,\n"
    )
    assert registry.get_enabled_source_ids(registry.read_registry(spark, path)) == []


@pytest.mark.parametrize("guard_formulas", [False, True])
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(CELLS, min_size=40, max_size=80))
@example(texts=[*EDGE_CASE_TEXTS, "x" * 1_100_000, '"\0', "\ufeff"])
def test_report_round_trips_arbitrary_text(
    spark, tmp_path_factory, guard_formulas, texts
):
    df = create_df(
        spark, "first string, last string", zip(texts, reversed(texts))
    ).coalesce(1)
    output_dir = str(tmp_path_factory.mktemp("report"))
    sheets = export_report([df], output_dir, guard_formulas=guard_formulas)
    assert_same_rows(read_sheet(spark, sheets["sheet0"], df.schema, guard_formulas), df)


def test_single_column_sheet_preserves_nulls_and_blanks(spark, tmp_path):
    df = create_df(
        spark, "name string", [(None,), ("",), (" ",), ("a",), (None,)]
    ).coalesce(1)
    sheets = export_report([df], str(tmp_path))
    assert_same_rows(read_sheet(spark, sheets["sheet0"], df.schema), df)


def test_export_validates_sheet_names_escapes_formulas_and_never_overwrites(
    spark, tmp_path
):
    df = create_df(spark, "id long, name string", [(-1, "=1+1")])
    now = datetime(2023, 1, 2, 3, 4, 5)
    export_report(
        [df, df], str(tmp_path), ["users", "more users"], now, guard_formulas=True
    )
    (part_file,) = (tmp_path / "output_230102_030405" / "more users").glob("*.csv")
    assert part_file.read_text() == "id,name\n-1,'=1+1\n"
    with pytest.raises(FileExistsError):
        export_report([df], str(tmp_path), now=now)
    for invalid_names in (["a"], ["a", "a"], ["a", "../b"]):
        with pytest.raises(ValueError):
            export_report([df, df], str(tmp_path), invalid_names)
