"""Test CSV sources and committed tables. All input lines are synthetic, and many are deliberately malformed."""

import math
from datetime import datetime
from types import SimpleNamespace

import pytest
from matchform.sources.feature_csv import read_feature_csv, write_feature_csv
from matchform.sources.files import glob_paths
from matchform.sources.shot_csv import (
    REQUIRED_COLUMNS,
    ShotCsv,
    export_lines,
    read_shot_csv,
)
from matchform.workspace import (
    new_scratch_path,
    get_checkpoint_dir,
    materialize,
    materialize_result,
)
from tests.comparing import assert_same_rows

HEADER = ",".join(REQUIRED_COLUMNS)


def make_csv_line(**overrides):
    defaults = dict(
        zip(
            REQUIRED_COLUMNS,
            ["1", "2024-03-10 02:30:00", "A", "B", "1", "0", "h", "Goal", "0.5"],
        )
    )
    return ",".join((defaults | overrides).values())


def test_classifies_each_line_by_first_matching_rule(spark, tmp_path):
    long_name = '"x", ' * 20_000
    accepted = {
        make_csv_line(match_id="9007199254740993.0", home_team=" A "): (
            9007199254740993,
            " A ",
            0.5,
        ),
        make_csv_line(match_id="+2e1", home_team='5" FC', xG=".5e-1"): (
            20,
            '5" FC',
            0.05,
        ),
        make_csv_line(
            match_id='"3"',
            home_team='"' + long_name.replace('"', '""') + '"',
            xG="None",
        ): (3, long_name, None),
        "4": (4, None, None),
    }
    bad_values = [
        *[make_csv_line(xG=text) for text in ("inf", "1e999", " 0.5", "0.5d", '"0,5"')],
        *[make_csv_line(home_goals=text) for text in ("1.5", "two", "1 ", "9" * 20)],
        *[
            make_csv_line(date=text)
            for text in ("2023-02-29 12:00:00", "2024-01-01", "2024-01-01 24:00:00")
        ],
        HEADER,
    ]
    malformed = [
        make_csv_line(xG='"0.5'),
        make_csv_line(home_team='"A""'),
        make_csv_line(date="soon") + ",",
    ]
    (tmp_path / "shots.csv").write_text(
        "\n".join([HEADER, "", *accepted, *bad_values, *malformed])
    )
    source = ShotCsv(spark, str(tmp_path))
    assert_same_rows(
        source.shots().select("match_id", "home_team", "xg"), list(accepted.values())
    )
    rejects = [(text, "bad_value", 1) for text in bad_values] + [
        (text, "malformed", 1) for text in malformed
    ]
    assert_same_rows(source.rejects().drop("file"), rejects)
    assert_same_rows(source.audit().drop("file"), [("", 21, 1, 0, 3, 13, 4)])


def test_reads_crlf_file_with_bom_across_partitions(spark, tmp_path):
    lines = [
        make_csv_line(match_id=str(n), date="10/03/2024 02:30") for n in range(300)
    ]
    (tmp_path / "my shots.csv").write_bytes(
        "\r\n".join(["﻿" + HEADER, *lines, make_csv_line()]).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        shots_df = read_shot_csv(
            spark, str(tmp_path / "*.csv"), date_pattern="dd/MM/yyyy HH:mm"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    kickoff = datetime(2024, 3, 10, 2, 30)
    assert_same_rows(
        shots_df.select("match_id", "date", "xg"),
        [(n, kickoff, 0.5) for n in range(300)],
    )


def test_export_writes_header_to_every_part_file(spark, tmp_path):
    lines_df = spark.range(3, 25).selectExpr(
        "7L AS file_id", "id AS line_no", "'line ' || id AS line_text"
    )
    export_lines(lines_df.repartition(3), str(tmp_path / "csv"), lines_per_part=10)
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("csv/file_id=7/*/part-*"))
    ]
    assert [part[0] for part in parts] == ["line 3"] * 3
    assert [text for part in parts for text in part[1:]] == [
        f"line {n}" for n in range(4, 25)
    ]


def test_feature_table_round_trips_through_csv(spark, tmp_path):
    texts = [
        " outer spaces ",
        'a "b", c\\',
        "two\nlines",
        "two\r\nlines",
        "a\rb",
        "Bré",
        "#1",
        "\t",
        '"',
    ]
    rows = [
        (2**62 + n, 0.1 + n / 3e9, datetime(2024, 3, 10, 2, 30, 0, n), t, n > 2)
        for n, t in enumerate(texts)
    ]
    schema = "id long, `x.y` double, date timestamp_ntz, name string, flag boolean"
    df = spark.createDataFrame(
        [*rows, (0, -math.inf, None, None, None)], schema
    ).coalesce(1)
    path = str(tmp_path / "features")
    assert [write_feature_csv(df, path), write_feature_csv(df, path)] == [
        len(rows) + 1
    ] * 2
    assert_same_rows(read_feature_csv(spark, path, multi_line=True), df, tolerance=0)


def test_unclosed_quote_does_not_silently_drop_later_rows(spark, tmp_path):
    lines = ["id,name,outcome", *(f"{n},A,home" for n in range(1011))]
    (tmp_path / "middle.csv").write_text(
        "\n".join([*lines[:11], '10,"A,home', *lines[12:]])
    )
    with pytest.raises(ValueError, match="unclosed quote"):
        read_feature_csv(spark, str(tmp_path / "middle.csv"))
    (tmp_path / "last.csv").write_text(
        "\n".join([*lines[:11], '10,A,"home', *lines[12:]])
    )
    assert len(read_feature_csv(spark, str(tmp_path / "last.csv")).collect()) == 1011


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            write_feature_csv(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def test_infers_schema_from_non_null_values(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,b,c,d,e\n1,1,NA,1,True\nNA,2.5,,x,nan\n")
    df = read_feature_csv(spark, str(tmp_path / "table.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "boolean",
    ]
    assert_same_rows(df, [(1, 1.0, None, "1", True), (None, 2.5, None, "x", None)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "example").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "example").inputFiles()
    )


def test_materialize_result_removes_only_its_own_scratch_files(spark):
    existing_df = materialize(spark.range(3), "before")
    result_df = materialize_result(
        spark, lambda: materialize(existing_df, "on-the-way"), "result"
    )
    assert existing_df.count() == result_df.count() == 3
    assert not glob_paths(spark, f"{get_checkpoint_dir(spark)}/*/on-the-way-*")


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
