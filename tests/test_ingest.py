"""Loading real CSV files. Their broken lines are made up for the tests."""

from __future__ import annotations

import gzip

import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.samples import (
    CSV_HEADER,
    INF,
    append_parquet_file,
    make_csv_line,
    csv_lines,
    create_df,
    make_transaction,
)
from txnrisk.operators.deliveries import audit_files, infer_types
from txnrisk.plans.ingest import combine_files, ingest_csv
from txnrisk.schemas import CSV_LINE
from txnrisk.sources.csv_files import (
    read_csv_lines,
    read_transactions_csv,
    write_transactions_csv,
)
from txnrisk.sources.datasets import read_dataset, read_transactions
from txnrisk.sources.tables import Table


def test_ingest_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "\r\n".join(
            [CSV_HEADER, make_csv_line(), "", make_csv_line(zip="3.0"), make_csv_line()]
        )
    )
    (tmp_path / "indexed.csv").write_text(
        "\n".join(
            [f",{CSV_HEADER}", f"0,{make_csv_line(trans_num='t2')}", make_csv_line()]
        )
    )
    for _run in range(2):
        ingested_df = ingest_csv(spark, f"{tmp_path}/*.csv", f"{tmp_path}/table")

    assert sorted(collect_rows(ingested_df.select("trans_num", "line_no"))) == [
        ("t1", 2),
        ("t1", 5),
        ("t2", 2),
    ]
    quarantine_df = read_dataset(spark, f"{tmp_path}/table_quarantine").drop(
        "file_name"
    )
    assert sorted(collect_rows(quarantine_df)) == [
        (3, make_csv_line(), "wrong_width", "22 fields instead of 23"),
        (4, make_csv_line(zip="3.0"), "bad_value", "zip"),
    ]
    transactions_df = (
        read_transactions(spark, f"{tmp_path}/table")
        .where("trans_num = 't1'")
        .drop("file_name", "line_no")
    )
    assert transactions_df.first().asDict() == make_transaction()


@pytest.mark.parametrize(
    "corrected",
    [["a", "c"], ["a", "b", "c"], [None, None, "c"], [None], []],
    ids=["shortened", "repaired", "newly broken", "all broken", "emptied"],
)
def test_reingesting_changed_file_matches_fresh_load(spark, tmp_path, corrected):
    def write_csv(name: str, ids: list[str | None]) -> None:
        (tmp_path / name).write_text(
            "\n".join(
                [CSV_HEADER, *(make_csv_line(trans_num=n) if n else "bad" for n in ids)]
            )
        )

    for name in ("changed.csv", "other.csv"):
        write_csv(name, ["a", None, "c"])
    ingest_csv(spark, f"{tmp_path}/*.csv", f"{tmp_path}/again")
    Table(spark, f"{tmp_path}/again").compact()
    write_csv("changed.csv", corrected)
    ingest_csv(spark, f"{tmp_path}/changed.csv", f"{tmp_path}/again")
    ingest_csv(spark, f"{tmp_path}/*.csv", f"{tmp_path}/fresh")
    for suffix in ("", "_quarantine"):
        assert_same_rows(
            *(
                collect_rows(read_dataset(spark, f"{tmp_path}/{name}{suffix}"))
                for name in ("again", "fresh")
            )
        )


def test_csv_round_trip_only_trims_whitespace(spark, tmp_path):
    edge_values = {
        "merchant": 'a "b",\\ c\\',
        "job": "x\r\ny\rz\n#",
        "amt": -INF,
        "lat": 0.1 + 0.2,
    }
    padded_row = make_transaction(row_no=7, city=" \n", first=' \t"A" ', **edge_values)
    write_transactions_csv(create_df(spark, [padded_row]), f"{tmp_path}/out")
    result_df = read_transactions_csv(spark, f"{tmp_path}/out", multi_line=True)
    assert result_df.first().asDict() == make_transaction(
        row_no=7, city=None, first='"A"', **edge_values
    )
    assert all(
        part.read_text().startswith(f",{CSV_HEADER}\n")
        for part in tmp_path.glob("out/*.csv")
    )

    (tmp_path / "plain.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\r\n{make_csv_line()}\r\n".encode())
    )
    assert (
        read_transactions_csv(spark, f"{tmp_path}/plain.csv.gz", multi_line=True)
        .first()
        .asDict()
        == make_transaction()
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    (tmp_path / "large.csv").write_text("\n".join(map(str, range(1, 3001))))
    (tmp_path / "small.csv").write_text("1\n2\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"1\n2\n3\n"))
    lines = collect_rows(read_csv_lines(session, str(tmp_path)))
    assert len(lines) == 3005
    assert all(line_no == int(text) for _, line_no, text in lines)


def test_reads_valid_csv_directly(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(f",{CSV_HEADER}\n7, {make_csv_line()} \n")
    assert read_transactions(spark, str(path)).first().asDict() == make_transaction(
        row_no=7
    )
    assert collect_column(
        read_transactions(spark, str(path)).where("is_fraud = 0"), "amt"
    ) == [50.0]
    inferred_types = dict(read_transactions_csv(spark, str(path), infer=True).dtypes)
    assert (inferred_types["cc_num"], inferred_types["dob"]) == ("bigint", "date")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text(f",{CSV_HEADER}\n7,{make_csv_line()}\n")
    (tmp_path / "plain.csv").write_text(f"{CSV_HEADER}\n{make_csv_line()}\n")
    with pytest.raises(Exception, match="header"):
        read_transactions(spark, f"{tmp_path}/*.csv").collect()


def test_rejects_file_missing_transaction_columns(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    for path in (
        f"{tmp_path}/other.csv",
        append_parquet_file(tmp_path / "lines", [], CSV_LINE),
    ):
        with pytest.raises(ValueError, match="trans_num"):
            read_transactions(spark, path)


def test_first_line_is_header_regardless_of_line_number(spark):
    lines = csv_lines(
        {
            "cut.csv": ["lost", CSV_HEADER, make_csv_line(), "short"],
            "whole.csv": [f",{CSV_HEADER}"],
        }
    )[1:]
    assert sorted(collect_rows(audit_files(create_df(spark, lines, CSV_LINE)))) == [
        ("cut.csv", False, 2, 0, 1, 0, 1, 4),
        ("whole.csv", True, 0, 0, 0, 0, 0, None),
    ]


def test_single_incompatible_value_widens_inferred_type(spark):
    lines = [
        ",a,b,c,d,e",
        "1,1,1,2024-01-01,2024-01-01,",
        "2,3000000000,1.5,2024-01-02,7,",
        "too,few",
    ]
    inferred_df = infer_types(
        create_df(spark, csv_lines({"any.csv": lines}), CSV_LINE)
    ).orderBy("position")
    assert collect_column(inferred_df, "column_name") == [
        "_c0",
        "a",
        "b",
        "c",
        "d",
        "e",
    ]
    assert collect_column(inferred_df, "inferred_type") == [
        "int",
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]


def test_combine_files_overwrites_existing_table(spark, tmp_path):
    source = append_parquet_file(tmp_path / "source", [make_transaction(row_no=0)])
    combine_files(spark, {"a": source, "b": source}, f"{tmp_path}/table")
    assert collect_column(
        combine_files(spark, {"c": source}, f"{tmp_path}/table"), "source"
    ) == ["c"]
