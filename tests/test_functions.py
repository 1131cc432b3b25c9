"""Column functions and registered SQL functions."""

from __future__ import annotations

import os

from eventlens.functions.text import ascii_upper, ascii_words, split_keep_inner
from eventlens.functions.udfs import register_split_words, register_weighted_average
from eventlens.plans import shop, text
from eventlens.session import use_utc
from eventlens.sources.tables import read_table


def test_split_keeps_inner_and_leading_empties(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,,",), (",a",)], "s string")
    got = [r[0] for r in df.select(split_keep_inner("s", ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"]]


def test_words_and_upper_case(spark):
    df = spark.createDataFrame([(" Ka\tka,  kaé \n",)], "s string")
    assert df.select(ascii_words("s")).first()[0] == ["Ka", "ka,", "kaé"]
    assert df.select(ascii_upper("s")).first()[0] == " KA\tKA,  KAé \n"


def test_registered_weighted_average(spark):
    register_weighted_average(spark)
    spark.createDataFrame([("zs", 80, 3), ("zs", 90, 2), ("li", 90, 3), ("li", 85, 2), ("x", 1, 0)],
                          "username string, score int, weight int").createOrReplaceTempView("scores")
    got = {r.username: r.w for r in spark.sql("SELECT username, weighted_avg(score, weight) AS w FROM scores "
                                              "GROUP BY username").collect()}
    assert got["zs"] == 84.0 and got["li"] == 88.0 and got["x"] is None


def test_registered_split_words_matches_the_job(spark, mid_dir):
    register_split_words(spark)
    read_table(spark, mid_dir, "text_lines").createOrReplaceTempView("text_lines_view")
    via_sql = spark.sql("""
        SELECT t.file_name, t.line_no, s.pos, s.word, s.length
        FROM text_lines_view t LEFT JOIN LATERAL split_words(t.line) s
        WHERE t.file_name LIKE 'notes/%'""")
    job = text.split_words(read_table(spark, mid_dir, "text_lines"))
    assert sorted(map(tuple, via_sql.collect()), key=repr) == sorted(map(tuple, job.collect()), key=repr)


def test_insert_into_named_table(spark, mid_dir, scratch_dir):
    use_utc(spark)
    events = shop.shop_line_ingest(read_table(spark, mid_dir, "shop_lines"))
    location = os.path.join(scratch_dir, "filtered_sums")
    spark.sql("DROP TABLE IF EXISTS filtered_sums")
    spark.sql(f"CREATE TABLE filtered_sums (user_id STRING, total_amount DOUBLE, order_count BIGINT) "
              f"USING parquet LOCATION '{location}'")
    shop.insert_filtered_sum(events, "filtered_sums")
    got = sorted(map(tuple, spark.table("filtered_sums").collect()))
    assert got == sorted(map(tuple, shop.filtered_sum_api(events).collect()))
