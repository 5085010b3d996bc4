"""Export folders as a data source: the lines of scan_exports in batch, new and changed files in a stream."""

from __future__ import annotations

import pytest

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.operators.ingest import scan_exports
from gaugeqc.sources import read_exports, stream_exports
from gaugeqc.streaming.exports_stream import start_export_stream
from gaugeqc.streaming.merge import read_clean_table

REPAIRS = "SELECT 1L AS repair_id, 'no such text' AS bad_text, '' AS fixed_text"
RULES = "SELECT 1L AS rule_id, 1 AS priority, 'none' AS pattern, 'x' AS canonical_id, 'X' AS canonical_name"


def _lines(lines):
    return sorted(tuple(row) for row in lines.select("source_file", "line_no", "line").collect())


@pytest.mark.parametrize("piece_bytes", [40, 1000, 2**26])
def test_lines_are_numbered_across_pieces(spark, tmp_path, piece_bytes):
    folder = tmp_path / "ex por%ts"
    folder.mkdir()
    # Made-up lines after a byte-order mark: short, empty and longer than several pieces; one file has no line feed at its end.
    texts = {
        "_Elm + Oak [2].csv": "Timestamp,é\r\n\n" + "x" * 200 + "\n" + "\n".join("ab" * (i % 9) for i in range(60)) + "\n\nend",
        "Ash.csv": "Timestamp\n1\n",
    }
    for name, text in {**texts, "Empty.csv": "", "notes.txt": "no export"}.items():
        (folder / name).write_text(text, "utf-8-sig" if name.startswith("_") else "utf-8", newline="")
    expected = [(name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    found = _lines(read_exports(spark, str(folder), pieceBytes=str(piece_bytes)))
    assert found == sorted(expected) == _lines(scan_exports(spark, str(folder)))


def test_a_folder_without_exports_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match=r"no \*.csv files"):
        read_exports(spark, str(tmp_path)).collect()


def test_stream_takes_new_and_changed_files(spark, tmp_path):
    folder, table = tmp_path / "exports", str(tmp_path / "readings")
    folder.mkdir()
    repairs, rules = spark.sql(REPAIRS), spark.sql(RULES)

    def update():
        lines = stream_exports(spark, str(folder), pieceBytes="50")
        start_export_stream(lines, repairs, rules, table, str(tmp_path / "state"), str(tmp_path / "checkpoint")).awaitTermination()
        return {(r.station_id, r.timestamp): (r.stage_ft, r.flow_cfs) for r in read_clean_table(spark, table).select(*CLEAN_COLUMNS).collect()}

    (folder / "Ash (Stream).csv").write_text("Timestamp,Stage (ft)\n2024-01-01 00:00:00,1\n2024-01-01 00:15:00,2\n")
    (folder / "Elm (Stream).csv").write_text("Timestamp,Stage (ft)\n2024-01-01 00:00:00,5\n")
    first = update()
    assert first == {
        ("ash", "2024-01-01 00:00:00"): ("1", None),
        ("ash", "2024-01-01 00:15:00"): ("2", None),
        ("elm", "2024-01-01 00:00:00"): ("5", None),
    }
    assert update() == first
    # The gauge got a flow sensor, and its export now has another column before the stage.
    (folder / "Ash (Stream).csv").write_text(
        "Timestamp,Flow (cfs),Stage (ft)\n2024-01-01 00:00:00,,1\n2024-01-01 00:15:00,,2\n2024-01-01 00:30:00,70,3\n"
    )
    (folder / "Oak (Stream).csv").write_text("Timestamp,Stage (ft)\n2024-01-01 00:00:00,9\n")
    second = {**first, ("ash", "2024-01-01 00:30:00"): ("3", "70"), ("oak", "2024-01-01 00:00:00"): ("9", None)}
    assert update() == second
    # Removing a file takes nothing back.
    (folder / "Elm (Stream).csv").unlink()
    assert update() == second
