"""User-profile jobs: clean the CSV export into the user table, latest profile per user, time labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import INTEGER_TEXT
from eventlens.functions.timefmt import parse_minute_or_second_time, strip_line_end

USER_COLUMNS = ["user_id", "user_name", "password", "gender", "age", "phone_number", "email", "nick_name",
                "register_time", "create_time", "update_time"]


def _null_text(col: str) -> Column:
    """The text 'NULL' read as a missing value."""
    return F.when(F.col(col) != "NULL", F.col(col))


def parse_profiles(rows: DataFrame) -> DataFrame:
    """Convert every export row; ``reason`` is NULL when the row converts, else why not."""
    uid_text = F.trim("userId")
    uid = F.when(uid_text.rlike(INTEGER_TEXT), uid_text.try_cast("bigint"))
    age_text = _null_text("age")
    age = F.when(age_text.rlike(INTEGER_TEXT), age_text.try_cast("int"))
    times = {name: parse_minute_or_second_time(strip_line_end(F.col(src)))
             for name, src in [("register_time", "registerTime"), ("create_time", "createTime"),
                               ("update_time", "updateTime")]}
    reason = (F.when(uid.isNull(), F.lit("bad_user_id"))
              .when(age_text.isNotNull() & age.isNull(), F.lit("bad_age"))
              .when(times["register_time"].isNull(), F.lit("bad_register_time"))
              .when(times["create_time"].isNull(), F.lit("bad_create_time"))
              .when(times["update_time"].isNull(), F.lit("bad_update_time")))
    return rows.select(
        F.col("id").alias("source_id_text"), reason.alias("reason"),
        uid.alias("user_id"),
        F.coalesce("userName", F.lit("")).alias("user_name"),
        F.coalesce("password", F.lit("")).alias("password"),
        _null_text("gender").alias("gender"),
        age.alias("age"),
        _null_text("phoneNumber").alias("phone_number"),
        _null_text("email").alias("email"),
        F.coalesce("nickName", F.lit("")).alias("nick_name"),
        *[c.alias(n) for n, c in times.items()],
    )


def user_profile_sync(rows: DataFrame) -> DataFrame:
    """Rows that convert, in the user table's snake_case columns (the export id is dropped)."""
    return parse_profiles(rows).filter(F.col("reason").isNull()).select(*USER_COLUMNS)


def profile_quarantine(rows: DataFrame) -> DataFrame:
    """Rows that fail conversion, with the export id and a reason."""
    return parse_profiles(rows).filter(F.col("reason").isNotNull()).select(
        F.col("source_id_text").alias("id"), "reason")


def append_profiles(rows: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append converted rows to the user table store and overwrite the quarantine of this run."""
    parsed = parse_profiles(rows).persist()
    try:
        parsed.filter(F.col("reason").isNull()).select(*USER_COLUMNS).write.mode("append").parquet(table_path)
        parsed.filter(F.col("reason").isNotNull()).select(F.col("source_id_text").alias("id"), "reason").write.mode(
            "overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def user_profile_latest(rows: DataFrame) -> DataFrame:
    """One current profile per user: latest update_time, ties to the larger source id; and its row count."""
    synced = parse_profiles(rows).filter(F.col("reason").isNull()).withColumn(
        "source_id", F.col("source_id_text").try_cast("bigint"))
    best = F.max(F.struct("update_time", "source_id", "user_name", "gender", "age", "email"))
    return synced.groupBy("user_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("profile_rows")).select(
        "user_id", F.col("_b.source_id").alias("source_id"), F.col("_b.user_name").alias("user_name"),
        F.col("_b.gender").alias("gender"), F.col("_b.age").alias("age"), F.col("_b.email").alias("email"),
        F.col("_b.update_time").alias("update_time"), "profile_rows")


def time_normalize(rows: DataFrame, zone: str = "+08:00") -> DataFrame:
    """updateTime read as wall time in ``zone``: instant, epoch ms, minute floor and UTC labels."""
    wall = parse_minute_or_second_time(strip_line_end(F.col("updateTime")))
    instant = F.to_utc_timestamp(wall, zone)
    return rows.select(
        "id", instant.alias("instant")).select(
        "id", "instant", F.unix_millis("instant").alias("epoch_ms"),
        F.date_trunc("minute", "instant").alias("minute_start"),
        F.date_format("instant", "yyyyMMdd").alias("day_label"),
        F.date_format("instant", "yyyyMMddHHmmss").alias("second_label"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

def _time_sql(col: str) -> str:
    t = f"regexp_replace({col}, '[ \\r\\n]+$', '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M') END")


PROFILE_ROWS_CTE = f"""
converted AS (
  SELECT id,
         CASE WHEN regexp_full_match(trim(userId), '-?[0-9]+') THEN TRY_CAST(trim(userId) AS BIGINT) END AS user_id,
         coalesce(userName, '') AS user_name, coalesce(password, '') AS password,
         nullif(gender, 'NULL') AS gender,
         nullif(age, 'NULL') AS age_text,
         CASE WHEN regexp_full_match(nullif(age, 'NULL'), '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age,
         nullif(phoneNumber, 'NULL') AS phone_number, nullif(email, 'NULL') AS email,
         coalesce(nickName, '') AS nick_name,
         {_time_sql('registerTime')} AS register_time,
         {_time_sql('createTime')} AS create_time,
         {_time_sql('updateTime')} AS update_time
  FROM user_profiles
), synced AS (
  SELECT * FROM converted
  WHERE user_id IS NOT NULL AND NOT (age_text IS NOT NULL AND age IS NULL)
    AND register_time IS NOT NULL AND create_time IS NOT NULL AND update_time IS NOT NULL
)
"""

USER_PROFILE_SYNC_SQL = "WITH " + PROFILE_ROWS_CTE + """
SELECT user_id, user_name, password, gender, age, phone_number, email, nick_name, register_time, create_time,
       update_time
FROM synced
"""

USER_PROFILE_LATEST_SQL = "WITH " + PROFILE_ROWS_CTE + """
SELECT user_id, CAST(id AS BIGINT) AS source_id, user_name, gender, age, email, update_time,
       count(*) OVER (PARTITION BY user_id) AS profile_rows
FROM synced
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_time DESC, CAST(id AS BIGINT) DESC) = 1
"""

TIME_NORMALIZE_SQL = f"""
WITH t AS (SELECT id, {_time_sql('updateTime')} - INTERVAL 8 HOUR AS instant FROM user_profiles)
SELECT id, instant, epoch_ms(instant) AS epoch_ms, date_trunc('minute', instant) AS minute_start,
       strftime(instant, '%Y%m%d') AS day_label, strftime(instant, '%Y%m%d%H%M%S') AS second_label
FROM t
"""
