"""Text-to-type rules of the new-user files and text standardisation."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake import model
from shoplake.functions import convert
from shoplake.operators import staging

COLS = convert.USER_COLUMNS


def line(spark, **fields):
    row = {c: None for c in COLS}
    row.update(fields)
    return spark.createDataFrame([("f.csv", 2, *[row[c] for c in COLS])], model.SIGNUP_SCHEMA)


def failed(spark, lenient=False, **fields):
    return convert.typed_users(line(spark, **fields), lenient=lenient).first()["failed_columns"]


def test_integers(spark):
    assert failed(spark, id="12", age=" 34 ") == []
    assert failed(spark, age="34.0") == ["age"]
    assert failed(spark, age="34.0", lenient=True) == []
    assert failed(spark, age="40000") == ["age"]
    assert failed(spark, age="abc") == ["age"]
    assert failed(spark, age="") == ["age"]
    assert failed(spark, id="x123") == ["id"]
    assert failed(spark, age=None) == []


def test_timestamps_ignore_zone_text(spark):
    for text in ["2022-01-02 03:04:05+02:00", "2022-01-02 03:04:05 UTC", "2022-01-02T03:04:05.123456"]:
        row = convert.typed_users(line(spark, created_at=text)).first()
        assert row["failed_columns"] == []
        assert row["created_at"].replace(microsecond=0) == dt.datetime(2022, 1, 2, 3, 4, 5)
    assert failed(spark, created_at="2022") == ["created_at"]
    assert failed(spark, created_at="not a date") == ["created_at"]
    assert failed(spark, created_at="2022-02-30") == ["created_at"]


def test_text_limits_ignore_trailing_spaces(spark):
    assert failed(spark, gender="F" * 20 + "   ") == []
    assert failed(spark, gender="F" * 21) == ["gender"]
    assert failed(spark, country="x" * 101, first_name="y" * 256) == ["first_name", "country"]


def test_field_failures_keep_original_text(spark):
    df = line(spark, age="abc", latitude="1.5", longitude="east")
    got = {(r["column_name"], r["value"]) for r in staging.field_failures(df).collect()}
    assert got == {("age", "abc"), ("longitude", "east")}


def test_standardize_is_idempotent_and_folds_case(spark):
    users = spark.createDataFrame(
        # made-up names and addresses for the test
        [(1, "  Ana\t María ", "ÉLODIE", "  Foo@Example.COM ", 30, " female", "x", "1  Main\nSt", " ab1 2cd ", "São  Paulo", "Brasil", 0.0, 0.0, "Search", None),
         (2, "   ", None, "a@b.c", 30, "Male", None, None, None, None, None, None, None, None, None)],
        model.schema("site_users"),
    )
    once = staging.standardize_users(users)
    twice = staging.standardize_users(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    r = once.filter("id = 1").first()
    assert (r["first_name"], r["email"], r["gender"], r["postal_code"], r["street_address"]) == ("Ana María", "foo@example.com", "F", "AB1 2CD", "1 Main St")
    r2 = once.filter("id = 2").first()
    assert r2["first_name"] is None and r2["gender"] == "M"


def test_stage_keeps_latest_line_per_id(spark):
    rows = []
    for fname, ln, uid, email in [("users_1.csv", 2, "7", "OLD@x.com"), ("users_2.csv", 2, "7", "new@x.com"), ("users_2.csv", 3, "8", "b@x.com")]:
        vals = {c: None for c in COLS}
        vals.update(id=uid, email=email, created_at="2024-01-01 00:00:00")
        rows.append((fname, ln, *[vals[c] for c in COLS]))
    bad = {c: None for c in COLS}
    bad.update(id="9", age="abc")
    rows.append(("users_2.csv", 4, *[bad[c] for c in COLS]))
    staged, rejects = staging.stage_users(spark.createDataFrame(rows, model.SIGNUP_SCHEMA))
    assert {(r["id"], r["email"]) for r in staged.collect()} == {(7, "new@x.com"), (8, "b@x.com")}
    assert [(r["line_number"], r["failed_columns"]) for r in rejects.collect()] == [(4, ["age"])]


def test_a_space_before_the_date_passes_in_lenient_mode_only(spark):
    df = spark.createDataFrame([(" 2024-01-02",), ("2024-01-02 ",)], "created_at string")
    strict, lenient = (df.select(convert.convert_column("created_at", mode)[1]).collect() for mode in (False, True))
    assert [r[0] for r in strict] == [True, False] and [r[0] for r in lenient] == [False, False]
