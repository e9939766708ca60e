"""Reports as Hive text lines, and single data files of the lake."""

from __future__ import annotations

from orderlake.functions.hive_text import hive_text_lines, read_hive_text
from orderlake.session import new_work_dir
from orderlake.sources.catalog import publish_partition
from orderlake.sources.lake import append_lake, lake_files, read_lake_file
from orderlake.schemas import lake_schema


def test_a_row_stays_one_stored_line(spark):
    # Labels made up for the test: line ends, the field separator, quotes, NULL and empty text.
    rows = spark.createDataFrame([(1, "a\nb\r\nc\x01d", 'quo"te, é', "2023"), (2, None, "", "2023")],
                                 "id int, Make string, Model string, year string")
    lines = hive_text_lines(rows.selectExpr("id", "Make", "Model", "cast(1.5 as decimal(28,2)) Revenue", "year"), ["year"])
    table, work = "hive_lines", new_work_dir(spark, "test-hive")
    for _ in range(2):
        publish_partition(spark, lines.drop("year"), table, "2023-04-10", "replace", f"{work}/t", file_format="text")
    publish_partition(spark, lines.drop("year"), table, "2023-04-11", "replace", f"{work}/t", file_format="text")
    stored = spark.table(table).where("day = '10'")
    assert sorted(r.line for r in stored.collect()) == [
        '1\x01a b  c d\x01quo"te, é\x011.50', "2\x01\\N\x01\x011.50"]
    assert spark.table(table).count() == 4
    schema = rows.drop("year").schema
    assert [tuple(r) for r in read_hive_text(stored, schema).drop("year", "month", "day").orderBy("id").collect()] == [
        (1, "a b  c d", 'quo"te, é'), (2, None, "")]


def test_one_file_comes_back_with_its_load_date(spark):
    work = new_work_dir(spark, "test-file")
    schema = lake_schema("inventory")
    for ids in ([1, 2], [3]):
        append_lake(spark.createDataFrame([(i, i * 10, "2023", "04", "09") for i in ids], schema), work, "inventory")
    append_lake(spark.createDataFrame([(4, 40, "2023", "04", "10")], schema), work, "inventory")
    files = lake_files(spark, work, "inventory", "2023-04-09").collect()
    assert sorted(f["rows"] for f in files) == [1, 2]
    found = [sorted(tuple(r) for r in read_lake_file(spark, work, "inventory", f.file).collect()) for f in files]
    assert sorted(found) == [[(1, 10, "2023", "04", "09"), (2, 20, "2023", "04", "09")], [(3, 30, "2023", "04", "09")]]
