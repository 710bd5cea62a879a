"""Zipped CSV snapshots load like landed raw lines."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from concord.operators import conform
from concord.plans import load
from concord.sinks.store import TableStore
from concord.sources.archive import ArchiveLayoutError, archive_table_lines, read_register_archives

HEADER = (
    "CompanyName, CompanyNumber,Extra,CompanyCategory,CompanyStatus,CountryOfOrigin,IncorporationDate,"
    "SICCode.SicText_1,Mortgages.NumMortCharges,Mortgages.NumMortOutstanding,"
    "Mortgages.NumMortPartSatisfied,Mortgages.NumMortSatisfied"
)
# Rows below are invented for the test; the second spans two physical lines.
BODY = [
    '"  ALPHA LTD ",00000001,x,Private,Active,United Kingdom,02/03/2020,62012 - Software,3,1,0,2',
    '"BETA, ""B""\nLTD",SC000002,x,Private,Active,United Kingdom,31/02/2020,None Supplied,,,,',
    "NA,00000003,x,Private,Liquidation,,,,3.9,0,0,0",
]


def write_zip(path, members: dict[str, str]):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_archive_lines_and_cleaning(spark, scratch):
    write_zip(f"{scratch}/a.zip", {"part000.csv": "\n".join([HEADER, *BODY]) + "\n"})
    write_zip(f"{scratch}/b.zip", {"part001.csv": "\n".join([HEADER, BODY[0].replace("00000001", "00000004")]) + "\n"})
    raw = read_register_archives(spark, scratch)
    lines = sorted((r["source_file"].split("/")[-1], r["line_no"], r["company_number"]) for r in raw.collect())
    assert lines == [
        ("part000.csv", 2, "00000001"),
        ("part000.csv", 3, "SC000002"),
        ("part000.csv", 5, "00000003"),
        ("part001.csv", 2, "00000004"),
    ]
    rows = {r["company_number"]: r for r in conform.conform_register_rows(raw).collect()}
    assert rows["00000001"]["company_name"] == "ALPHA LTD"
    assert rows["00000001"]["incorporation_date"] == dt.date(2020, 3, 2)
    assert rows["SC000002"]["company_name"] == 'BETA, "B"\nLTD'
    assert rows["00000003"]["company_name"] == "" and rows["00000003"]["no_mortgages"] == 3


def test_missing_header_fails(spark, scratch):
    write_zip(f"{scratch}/bad.zip", {"part.csv": HEADER.replace("CompanyStatus,", "") + "\n"})
    with pytest.raises(Exception, match="missing columns"):
        read_register_archives(spark, scratch).collect()
    assert issubclass(ArchiveLayoutError, ValueError)


def test_load_from_archives(spark, scratch):
    archives = f"{scratch}/archives"
    os.makedirs(archives)
    write_zip(f"{archives}/a.zip", {"part000.csv": "\n".join([HEADER, *BODY]) + "\n"})
    table = load.load_register_archives(TableStore(spark, f"{scratch}/store"), archives)
    assert sorted(r["company_number"] for r in table.collect()) == ["00000001", "00000003", "SC000002"]


def test_members_of_one_name_are_different_files(spark, scratch):
    archives = f"{scratch}/archives"
    os.makedirs(archives)
    for i in range(4):
        write_zip(f"{archives}/{i}.zip", {"snapshot.csv": "\n".join([HEADER, BODY[0].replace("00000001", f"{i:08d}")]) + "\n"})
    raw = read_register_archives(spark, archives)
    assert conform.conform_register_rows(raw).count() == 4
    # The same archives as a table of names and contents.
    rows = [(f"{i}.zip", bytearray(open(f"{archives}/{i}.zip", "rb").read())) for i in range(4)]
    table = archive_table_lines(spark.createDataFrame(rows, "archive_name string, content binary"))
    assert sorted(r["source_file"] for r in table.collect()) == [f"{i}.zip/snapshot.csv" for i in range(4)]
    loaded = load.load_register_snapshot(TableStore(spark, f"{scratch}/store"), table)
    assert sorted(r["company_number"] for r in loaded.collect()) == [f"{i:08d}" for i in range(4)]


@pytest.mark.parametrize(
    "members, reason",
    [
        ({"part.csv": ""}, "empty"),
        ({"part.txt": "\n".join([HEADER, *BODY])}, "no CSV file"),
        ({}, ""),  # refused by the zip reader itself
        ({"part.csv": "\n".join([HEADER, "A LTD,00000009"])}, "columns"),
    ],
)
def test_unusable_archives_fail_the_load(spark, scratch, members, reason):
    archives = f"{scratch}/archives"
    os.makedirs(archives)
    write_zip(f"{archives}/a.zip", {"part.csv": "\n".join([HEADER, *BODY])})
    store = TableStore(spark, f"{scratch}/store")
    load.load_register_archives(store, archives)
    write_zip(f"{archives}/b.zip", members)
    with pytest.raises(Exception, match=reason):
        load.load_register_archives(store, archives)
    assert store.read(load.REGISTER_TABLE).count() == 3  # as it was


def test_a_header_alone_is_an_archive_without_lines(spark, scratch):
    write_zip(f"{scratch}/a.zip", {"part.csv": HEADER})
    write_zip(f"{scratch}/b.zip", {"part.csv": HEADER + "\n"})
    assert read_register_archives(spark, scratch).count() == 0
