"""CSV extracts in several encodings, on made-up files."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from acctsentry.sources.csv_files import UndecodableFileError, file_encodings, read_csv_files

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("branch_no", T.StringType()), T.StructField("tx_amt", T.DoubleType())])


def write(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_columns_are_matched_in_each_file(spark, tmp_path):
    path = write(tmp_path, {
        "a.csv": "row_id,branch_no,tx_amt\n1,B1,2.5\n2,,\n".encode(),
        "b.csv": ' tx_amt ,row_id,branch_no\n7.25,3,"分行 ""東"", 2"\n'.encode("big5"),
        "c.csv": 'branch_no,tx_amt,row_id\n"say ""hi""",1,4\n"back\\slash",1,5\n'.encode(),
        "empty.csv": b"",
        "only_header.csv": b"row_id,branch_no,tx_amt\n",
        "notes.txt": b"\xff",
    })
    rows = sorted(map(tuple, read_csv_files(spark, path, SCHEMA).collect()))
    assert rows == [(1, "B1", 2.5), (2, None, None), (3, '分行 "東", 2', 7.25), (4, 'say "hi"', 1.0), (5, "back\\slash", 1.0)]


def test_a_file_is_checked_and_read_by_several_tasks(spark, tmp_path):
    lines = [f"{i},分行{i % 7},{i}.5" for i in range(20_000)]
    path = write(tmp_path, {"large.csv": ("row_id,branch_no,tx_amt\n" + "\n".join(lines)).encode("big5")})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        found = read_csv_files(spark, path, SCHEMA)
        assert found.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, found.collect())) == [(i, f"分行{i % 7}", i + 0.5) for i in range(20_000)]
        # One bad byte in the last part decides for the whole file.
        write(tmp_path, {"large.csv": ("row_id,branch_no,tx_amt\n" + "\n".join(lines)).encode("big5") + b"\xff\xff"})
        with pytest.raises(UndecodableFileError, match="large.csv"):
            read_csv_files(spark, path, SCHEMA)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_byte_is_replaced(spark, tmp_path):
    """Whatever two bytes a file holds, reading it either gives text without
    replacements or fails."""
    for lead, trail in ((0xA1, 0xC3), (0xA1, 0x45), (0xC6, 0xA1), (0xF9, 0xD6), (0xF9, 0xFE), (0xA4, 0x40)):
        path = write(tmp_path, {"pair.csv": b"row_id,branch_no,tx_amt\n1," + bytes([lead, trail]) + b",1\n"})
        ((_, charset, _),) = file_encodings(spark, path)
        if charset is None:
            with pytest.raises(UndecodableFileError):
                read_csv_files(spark, path, SCHEMA)
        else:
            assert "�" not in read_csv_files(spark, path, SCHEMA).first()["branch_no"]


def test_no_files_give_no_rows(spark, tmp_path):
    assert read_csv_files(spark, str(tmp_path), SCHEMA).count() == 0
