"""Nested JSON deliveries, on lines made up for the test; one is broken on purpose."""

from __future__ import annotations

from retailforge.sources.json_records import delivered_fields, load_records, read_records, sale_lines, text_field

FIRST = ['{"sale_id":"S1","item":{"product_id":" ñ 🎮 ","quantity":"2"}}', "", '{"sale_id":"S2","item":{"prod', '"text"', "[1]", '{"a":1,"a":2}']
SECOND = ['{"sale_id":"S3","item":{"quantity":"1"},"note":{"comments":"two\\nlines"},"till":{"number":7}}', "{}"]


def test_new_fields_and_broken_lines(spark, scratch):
    for number, lines in ((1, FIRST), (2, SECOND)):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/export-{number}")
    table = f"{scratch}/table"
    assert read_records(spark, table).count() == 0
    assert load_records(spark, f"{scratch}/export-1", 1, table)
    before = sorted(map(str, sale_lines(read_records(spark, table)).collect()))
    assert load_records(spark, f"{scratch}/export-2", 2, table)
    assert not load_records(spark, f"{scratch}/export-2", 2, table)  # loaded once
    records = read_records(spark, table)
    rows = sale_lines(records)
    assert sorted(map(str, rows.where("delivery = 1").collect())) == before
    got = sorted((tuple(r) for r in rows.collect()), key=str)
    assert got == sorted([
        (1, "S1", " ñ 🎮 ", "2", None, None, None), *((1, *[None] * 5, line) for line in FIRST[2:]),
        (2, "S3", None, "1", None, "two\nlines", None), (2, *[None] * 6)], key=str)
    assert {r[0] for r in records.select(text_field("$.till.number")).collect()} == {None, "7"}  # no one declared it
    fields = dict(delivered_fields(records).collect())
    assert "till" in fields[2] and "till" not in fields[1]


def test_a_cut_off_load_is_not_seen(spark, scratch):
    spark.createDataFrame([('{"sale_id":"S1"}',)], "value string").write.text(f"{scratch}/export")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/table/delivery-0000000001-0000")
    assert read_records(spark, f"{scratch}/table").count() == 0
    assert load_records(spark, f"{scratch}/export", 1, f"{scratch}/table")
    assert read_records(spark, f"{scratch}/table").count() == 1
