"""Raw register lines to the typed register table: cleaning rules, validation and the load jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from concord.operators import conform
from concord.plans import load
from concord.schemas import RAW_REGISTER_SCHEMA, RAW_REGISTER_TEXT_COLUMNS
from concord.sinks.store import TableStore

FILE = "register-part000.csv"


def raw(spark, lines: list[dict]):
    """Raw delivery rows; unspecified fields are NULL."""
    rows = []
    for i, line in enumerate(lines):
        rows.append(
            (line.get("source_file", FILE), line.get("line_no", i + 2), *[line.get(c) for c in RAW_REGISTER_TEXT_COLUMNS])
        )
    return spark.createDataFrame(rows, RAW_REGISTER_SCHEMA)


# Company rows below are invented for the test.
BASIC = [
    dict(company_name="  ALPHA LTD ", company_number="00000001", company_category="Private", company_status="Active",
         country_of_origin="United Kingdom", incorporation_date="02/03/2020", sic_text_1="62012 - Software",
         num_mort_charges="3", num_mort_outstanding="1", num_mort_part_satisfied="0", num_mort_satisfied="2"),
    dict(company_name='BETA, "B" LTD', company_number="SC000002", company_category="Private", company_status="Active",
         country_of_origin="United Kingdom", incorporation_date="31/02/2020", sic_text_1="None Supplied",
         num_mort_charges="", num_mort_outstanding=None, num_mort_part_satisfied="NA", num_mort_satisfied="nan"),
    dict(company_name="NA", company_number="00000003", company_category="Private", company_status="Liquidation",
         country_of_origin="", incorporation_date=None, sic_text_1=None,
         num_mort_charges="3.9", num_mort_outstanding="0", num_mort_part_satisfied="0", num_mort_satisfied="0"),
]


def by_key(df):
    return {r["company_number"]: r.asDict() for r in df.collect()}


def test_cleaning_rules(spark):
    got = by_key(conform.conform_register_rows(raw(spark, BASIC)))
    a, b, c = got["00000001"], got["SC000002"], got["00000003"]
    assert a["company_name"] == "ALPHA LTD"
    assert a["incorporation_date"] == dt.date(2020, 3, 2)
    assert [a[k] for k in ("no_mortgages", "mortgages_outstanding", "mortgages_part_satisfied", "mortgages_satisfied")] == [3, 1, 0, 2]
    assert b["company_name"] == 'BETA, "B" LTD'
    assert b["incorporation_date"] is None
    assert [b[k] for k in ("no_mortgages", "mortgages_outstanding", "mortgages_part_satisfied", "mortgages_satisfied")] == [0, 0, 0, 0]
    assert (c["company_name"], c["country_of_origin"], c["sic_code"]) == ("", "", "")
    assert c["incorporation_date"] is None and c["no_mortgages"] == 3


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/01/1600", dt.date(1600, 1, 1)),
        ("1/2/2020", dt.date(2020, 2, 1)),
        ("29/02/2024", dt.date(2024, 2, 29)),
        ("29/02/2023", None),
        ("2014-09-23", None),
        ("01/01/20201", None),
        (" 01/01/2020", None),
        ("NULL", None),
    ],
)
def test_dayfirst_dates(spark, text, expected):
    line = dict(BASIC[0], incorporation_date=text)
    assert conform.conform_register_rows(raw(spark, [line])).first()["incorporation_date"] == expected


@pytest.mark.parametrize(
    "text,value,invalid",
    [("3.0", 3, False), ("-2", -2, False), (".5", 0, False), ("#N/A", 0, False), ("abc", None, True), ("1e3", None, True),
     ("99999999999", None, True)],
)
def test_counts(spark, text, value, invalid):
    line = dict(BASIC[0], num_mort_charges=text)
    row = conform.typed_lines(raw(spark, [line])).first()
    assert (row["no_mortgages"], row["invalid_count"]) == (value, invalid)


def test_unicode_whitespace_and_truncation(spark):
    # Padding with tab, no-break space, ideographic space and a line separator.
    padded = "\t\u00a0\u3000GAMMA  LTD\u2028 "
    long_name = "X" * 300
    lines = [dict(BASIC[0], company_name=padded), dict(BASIC[0], company_number=" 00000009", company_name=long_name)]
    got = by_key(conform.conform_register_rows(raw(spark, lines)))
    assert got["00000001"]["company_name"] == "GAMMA  LTD"
    assert got["00000009"]["company_name"] == "X" * 255


def test_truncation_follows_stripping(spark):
    # 49 letters then a space and more text: the 50-character cut ends in the inner space.
    status = "  " + "A" * 49 + " B"
    row = conform.conform_register_rows(raw(spark, [dict(BASIC[0], company_status=status)])).first()
    assert row["company_status"] == "A" * 49 + " "


def test_copies_count_once_and_violations(spark):
    lines = BASIC + [dict(BASIC[0], line_no=2)]  # an exact copy of the first line
    assert conform.conform_register_rows(raw(spark, lines)).count() == 3
    assert conform.register_load_violations(raw(spark, lines)).count() == 0

    dup = BASIC + [
        dict(BASIC[1], company_number=" 00000001", line_no=9),
        dict(BASIC[2], company_number="00000004", num_mort_satisfied="abc", line_no=10),
    ]
    found = sorted((r["line_no"], r["company_number"], r["violation"]) for r in conform.register_load_violations(raw(spark, dup)).collect())
    assert found == [(2, "00000001", "duplicate_key"), (9, "00000001", "duplicate_key"), (10, "00000004", "invalid_count")]


def test_keys_compare_case_sensitively(spark):
    lines = [dict(BASIC[0], company_number="sc000002"), dict(BASIC[1])]
    assert conform.register_load_violations(raw(spark, lines)).count() == 0


def test_load_writes_typed_table(spark, scratch):
    store = TableStore(spark, scratch)
    lines = BASIC + [dict(BASIC[0], line_no=2)]
    table = load.load_register_snapshot(store, raw(spark, lines))
    assert table.count() == 3
    assert [f.dataType.simpleString() for f in table.schema.fields][5:8] == ["date", "string", "int"]
    assert store.versions("register_companies") == [1]


@pytest.mark.parametrize("bad", [dict(BASIC[2], num_mort_charges="abc"), dict(BASIC[2], company_number="00000001")])
def test_load_fails_and_writes_nothing(spark, scratch, bad):
    store = TableStore(spark, scratch)
    with pytest.raises(load.RegisterLoadError):
        load.load_register_snapshot(store, raw(spark, BASIC[:2] + [bad]))
    assert not store.exists("register_companies")
    stored = load.load_register_snapshot(store, raw(spark, BASIC[:2])).collect()
    with pytest.raises(load.RegisterLoadError):
        load.load_register_snapshot(store, raw(spark, BASIC[:2] + [bad]))
    assert store.read("register_companies").collect() == stored


def test_prefix_load(spark, scratch):
    lines = [dict(BASIC[0], company_number=f"{i:08d}", line_no=i + 2) for i in range(30)]
    lines.append(dict(BASIC[0], company_number="00000000", line_no=500))  # a repeated key beyond the prefix
    store = TableStore(spark, scratch)
    first = load.register_prefix_load(store, raw(spark, lines), 10)
    assert sorted(r["company_number"] for r in first.collect()) == [f"{i:08d}" for i in range(10)]
    with pytest.raises(load.RegisterLoadError):
        load.register_prefix_load(store, raw(spark, lines), 0)


def test_prefix_orders_by_member_then_line(spark, scratch):
    lines = [
        dict(BASIC[0], source_file="b.csv", line_no=2, company_number="B1"),
        dict(BASIC[0], source_file="a.csv", line_no=10, company_number="A10"),
        dict(BASIC[0], source_file="a.csv", line_no=9, company_number="A9"),
    ]
    got = load.register_prefix_load(TableStore(spark, scratch), raw(spark, lines), 2)
    assert sorted(r["company_number"] for r in got.collect()) == ["A10", "A9"]


def test_append_checks_batch_and_stored_keys(spark, scratch):
    store = TableStore(spark, scratch)
    load.load_register_snapshot(store, raw(spark, BASIC[:2]))
    before = store.read("register_companies").count()
    violations = load.append_register_batch(store, raw(spark, BASIC))
    assert sorted((r["company_number"], r["violation"]) for r in violations.collect()) == [
        ("00000001", "existing_key"),
        ("SC000002", "existing_key"),
    ]
    assert store.read("register_companies").count() == before
    assert load.append_register_batch(store, raw(spark, [BASIC[2]])).count() == 0
    assert store.read("register_companies").count() == before + 1


def test_snapshot_changes(spark):
    stored = conform.conform_register_rows(raw(spark, BASIC[:2])).drop("source_file", "line_no")
    renamed = dict(BASIC[1], company_name="BETA TWO LTD", num_mort_charges="1")
    changes = conform.register_snapshot_changes(raw(spark, [BASIC[0], renamed, BASIC[2]]), stored)
    got = {r["company_number"]: (r["change"], r["changed_columns"]) for r in changes.collect()}
    assert got == {"SC000002": ("changed", ["company_name", "no_mortgages"]), "00000003": ("added", None)}
    removed = conform.register_snapshot_changes(raw(spark, [BASIC[0]]), stored)
    assert {r["company_number"]: r["change"] for r in removed.collect()} == {"SC000002": "removed"}


def test_hot_repeated_key_lists_every_line(spark):
    # Generated lines: every third line reuses one key; every fifth line also lands twice.
    lines = []
    for ln in range(2, 302):
        key = "00000042" if ln % 3 == 0 else f"{ln:08d}"
        line = dict(BASIC[0], company_number=key, line_no=ln)
        lines.append(line)
        if ln % 5 == 0:
            lines.append(dict(line))
    found = conform.register_load_violations(raw(spark, lines)).collect()
    expected = sorted(ln for ln in range(2, 302) if ln % 3 == 0)
    assert sorted(r["line_no"] for r in found) == expected
    assert {(r["company_number"], r["violation"]) for r in found} == {("00000042", "duplicate_key")}


def test_column_profile(spark):
    schema = "source_file string, line_no long, name string, town string"
    rows = [("a", 1, "X", None), ("a", 1, "X", None), ("a", 2, "X", ""), ("a", 3, "éÉ ", " ")]
    got = {r[0]: tuple(r)[1:] for r in conform.register_column_profile(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"name": (3, 3, True, 2, 3), "town": (3, 1, False, 1, 1)}
    empty = conform.register_column_profile(spark.createDataFrame([], schema)).collect()
    assert sorted(map(tuple, empty)) == [("name", 0, 0, False, 0, None), ("town", 0, 0, False, 0, None)]
