"""Tests for the parallel CSV reader. All file contents are synthetic, and some are deliberately malformed."""

import random
from pathlib import Path

import pytest

from ledgerloom.sources.csv_files import CsvProfile, scan_csv
from ledgerloom.sources.deliveries import DropFolder
from tests import made_up
from tests.compare import collect_sorted_rows


def read_profiles_and_records(source):
    """Return the profile of every file and the numbered records of the well-formed files."""
    with scan_csv(
        source.folder.spark, [source.delivery(name) for name in source.names()]
    ) as scan:
        valid_files = [
            name for name, profile in scan.profiles.items() if not profile.malformed
        ]
        records = {name: [] for name in valid_files}
        for *record, name in collect_sorted_rows(
            scan.rows(valid_files, ["x", "y", "z"])
        ):
            records[name].append(tuple(record))
        return scan.profiles, records


def test_parses_csv_dialect(folder):
    files = {
        "text.csv": 'a,b,c\n NA ,null,\\\n"x, ""y""","two\n\nlines",é\n12" pizza,"ab"c,""\n',
        "blank.csv": "\na,b,c\n\n1\n   \n,,\n\t\n",
        "windows.csv": '﻿a,b,c\r\n1,"2\r\n3",4\r\n\r\n5,6,"7"\r\n',
        "unended 100%+[1].csv": "a,b,c\n1,2,3",
        "wrapped_header.csv": '"a\nA",b,c\n1,2,3\n',
        "header_only.csv": "a,b,c\n",
    }
    profiles, records = read_profiles_and_records(
        made_up.drop_folder(folder / "drop folder", files)
    )
    assert records == {
        "text.csv": [
            (1, " NA ", "null", "\\"),
            (2, 'x, "y"', "two\n\nlines", "é"),
            (3, '12" pizza', "abc", ""),
        ],
        "blank.csv": [(1, "1", "", ""), (2, "", "", ""), (3, "\t", "", "")],
        "windows.csv": [(1, "1", "2\r\n3", "4"), (2, "5", "6", "7")],
        "unended 100%+[1].csv": [(1, "1", "2", "3")],
        "wrapped_header.csv": [(1, "1", "2", "3")],
        "header_only.csv": [],
    }
    assert profiles["windows.csv"] == CsvProfile(
        ("a", "b", "c"), rows=2, malformed=False
    )
    assert profiles["wrapped_header.csv"].header == ("a\nA", "b", "c")


def test_detects_malformed_files(folder):
    files = {
        "empty.csv": "",
        "wide.csv": "a,b\n1,2,\n",
        "wide_over_lines.csv": 'a,b\n1,"2\n3",4\n',
        "open_at_end.csv": 'a,b\n1,2\n3,"4\n5,6\n',
        "open_header.csv": 'a,"b\n1,2\n',
        "open_then_swallowing.csv": 'a,b,c\n1,"2\n3,"4,5"\n',
        "sound.csv": 'a,b\n1,"2,\n,3"\n',
    }
    Path(folder.path, "latin_1.csv").write_bytes("a\ncafé\n".encode("latin-1"))
    _, records = read_profiles_and_records(made_up.drop_folder(folder, files))
    assert records == {"sound.csv": [(1, "1", "2,\n,3", "")]}


@pytest.mark.parametrize("split_bytes", [97, 1500])
def test_parses_records_across_split_boundaries(folder, configure, split_bytes):
    rng = random.Random(split_bytes)

    def random_field():
        return "".join(
            rng.choices(
                ["a", "é", ",", '"', "\n", " ", "\\"], k=rng.choice([0, 1, 3, 8])
            )
        )

    rows = [(random_field(), random_field(), random_field()) for _ in range(600)]
    rows[200] = ("spans many splits", "plain line\n" * 400, "")
    lines = ["a,b,c", *map(made_up.csv_record, rows)]
    for i in range(3, len(rows), 7):
        rows[i] = (f'{i}" stray', "", "")
        lines[i + 1] = f'{i}" stray'
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    profiles, records = read_profiles_and_records(
        made_up.drop_folder(folder, {"large.csv": "\n".join(lines)})
    )
    assert profiles["large.csv"].rows == len(rows)
    assert records["large.csv"] == [
        (row_number, *row) for row_number, row in enumerate(rows, 1)
    ]


def test_scan_recovers_from_executor_loss(spark, folder, configure):
    rows = [(str(i), "two\nlines") for i in range(1, 501)]
    source = made_up.drop_folder(
        folder, {"file.csv": "\n".join(["a,b", *map(made_up.csv_record, rows)])}
    )
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    with scan_csv(spark, [source.delivery("file.csv")]) as scan:
        spark_env = spark._jsc.sc().env()
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        # Simulate a smaller cluster, which would plan different splits for a new scan.
        configure({"spark.sql.files.maxPartitionBytes": "3000"})
        assert collect_sorted_rows(scan.rows(["file.csv"], ["a", "b"])) == [
            (int(a), a, b, "file.csv") for a, b in rows
        ]


def test_reads_part_file_directory_as_single_file(folder):
    parts = {
        "part-99999": 'a,b,c\n1,"2\n',
        "part-100000": '3",4\n5\n',
        "_SUCCESS": "not data",
    }
    made_up.drop_folder(folder / "parts.csv", parts)
    Path(folder.path, ".uploading.csv").write_text("a\n")
    _, records = read_profiles_and_records(DropFolder(folder))
    assert records == {"parts.csv": [(1, "1", "2\n3", "4"), (2, "5", "", "")]}


def test_directory_without_part_files_is_malformed(folder):
    (folder / "parts.csv").create()
    assert read_profiles_and_records(DropFolder(folder)) == (
        {"parts.csv": CsvProfile(malformed=True)},
        {},
    )


def test_control_count_validates_ambiguous_files(folder):
    bodies = {
        "swallowing": '1,"Shop\n2,x\n3,Pizza 12"\n',
        "suffixed": '1,"two\nlines" Ltd\n2\n3\n',
        "garbled": "1\n",
    }
    files = {f"{name}.csv": f"a,b\n{body}" for name, body in bodies.items()}
    count_files = {
        "_swallowing.csv.count": "3\n",
        "_suffixed.csv.count": "3",
        "_garbled.csv.count": "one",
    }
    _, records = read_profiles_and_records(
        made_up.drop_folder(folder, files | count_files)
    )
    assert records == {
        "suffixed.csv": [
            (1, "1", "two\nlines Ltd", ""),
            (2, "2", "", ""),
            (3, "3", "", ""),
        ]
    }


def test_preserves_carriage_returns_unless_header_ends_in_crlf(folder, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    body = "1,x\r\n\r\n2,y\r\n"
    files = {"unix.csv": f"a,b\n{body}", "windows.csv": f"\r\na,b\r\n{body}"}
    _, records = read_profiles_and_records(made_up.drop_folder(folder, files))
    assert records["unix.csv"] == [
        (1, "1", "x\r", ""),
        (2, "\r", "", ""),
        (3, "2", "y\r", ""),
    ]
    assert records["windows.csv"] == [(1, "1", "x", ""), (2, "2", "y", "")]


def test_single_line_records_are_not_shuffled(folder, records_moved):
    source = made_up.drop_folder(
        folder,
        {"file.csv": 'a,b\n1,"two\nlines"\n' + '2,"quoted, once"\n3,plain\n' * 15_000},
    )
    assert records_moved(lambda: read_profiles_and_records(source)).shuffled < 50
