"""Deposit batch requests: validation and flattening into one row per deposit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.tables import write_table

BLANK = r"\A\s*\z"


def _blank(col: str) -> Column:
    return F.col(col).isNull() | F.col(col).rlike(BLANK)


def first_duplicate(users: Column) -> Column:
    """The user id whose second occurrence comes earliest in the list; NULL if none repeats.

    The (user, position) pairs are sorted once, so a user's second occurrence
    is the entry right after its first; the earliest such position wins.
    Runs in O(n log n) per list inside the JVM.
    """
    pairs = F.filter(F.transform(users, lambda u, i: F.struct(u.alias("u"), i.alias("p"))),
                     lambda x: x["u"].isNotNull())
    s = F.array_sort(pairs)
    n = F.size(s)
    seconds = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.when((i < n) & (s[i]["u"] == s[i - 1]["u"]) & ((i == 1) | (s[i - 2]["u"] != s[i]["u"])),
                         F.struct(s[i]["p"].alias("p"), s[i]["u"].alias("u"))))
    earliest = F.array_min(F.filter(seconds, lambda x: x.isNotNull()))
    return F.when(n >= 2, earliest["u"])


def with_checks(batches: DataFrame) -> DataFrame:
    """Batches with the first failed check (``reason``, NULL if accepted) and the first repeated user (``_dup``)."""
    reqs = F.col("data.depositRequests")
    dup = first_duplicate(F.transform(reqs, lambda r: r["userId"]))
    reason = (F.when(_blank("clientId"), F.lit("client")).when(_blank("ip"), F.lit("ip"))
              .when(F.col("requestTime").isNull(), F.lit("time")).when(F.col("data").isNull(), F.lit("data"))
              .when(F.col("_dup").isNotNull(), F.lit("duplicate_user")))
    return batches.withColumn("_dup", F.when(reqs.isNotNull(), dup)).withColumn("reason", reason)


def deposit_batch_validate(batches: DataFrame) -> DataFrame:
    """Per batch row: status, the first failed check and the first repeated user."""
    reqs = F.col("data.depositRequests")
    return with_checks(batches).select(
        F.col("clientId").alias("client_id"), F.col("requestTime").alias("request_time"),
        F.col("data.processBatchNo").alias("process_batch_no"),
        F.when(reqs.isNotNull(), F.size(reqs)).cast("int").alias("request_count"),
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason", F.col("_dup").alias("first_duplicate_user"))


def flatten_deposits(batches: DataFrame) -> DataFrame:
    """One row per deposit request with its 0-based position; empty or missing lists give none."""
    exploded = batches.select(F.col("clientId").alias("client_id"),
                              F.col("data.processBatchNo").alias("process_batch_no"),
                              F.posexplode(F.col("data.depositRequests")).alias("pos", "r"))
    return exploded.select("client_id", "process_batch_no", F.col("pos").cast("int"),
                           F.col("r.userId").alias("user_id"), F.col("r.amount").alias("amount"))


def numbered_batches(batches: DataFrame) -> DataFrame:
    """Accepted batches by number, retries merged: ``data`` and whether rows of that number ``conflict`` in it.

    All rows without a number (NULL, empty or spaces) form one conflicting group.
    """
    accepted = with_checks(batches).filter(F.col("reason").isNull())
    number = F.when(F.trim("data.processBatchNo") != "", F.col("data.processBatchNo"))
    return accepted.groupBy(number.alias("process_batch_no")).agg(F.min("data").alias("data"), F.max("data").alias("_other")).select(
        "process_batch_no", "data", (F.col("process_batch_no").isNull() | (F.col("data") != F.col("_other"))).alias("conflict"))


def deposit_postings(batches: DataFrame) -> DataFrame:
    """Every deposit of a batch that can be posted: its place in the batch, user, amount and whether it ``succeeded``."""
    deposits = numbered_batches(batches).filter(~F.col("conflict")).select(
        "process_batch_no", F.posexplode("data.depositRequests").alias("pos", "r"))
    user = F.trim("r.userId")
    return deposits.select("process_batch_no", "pos", user.alias("user_id"), F.col("r.amount").alias("amount"),
                           F.coalesce((F.col("r.amount") > 0) & (user != ""), F.lit(False)).alias("succeeded"))


def deposit_ledger(batches: DataFrame) -> DataFrame:
    """Deposits posted per user, each batch once however often it was sent."""
    return deposit_postings(batches).filter("succeeded").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("deposit_count"), F.sum(F.col("amount").cast("decimal(38,0)")).cast("decimal(38,0)").alias(
            "total_amount"))


def write_deposit_ledger(batches: DataFrame, postings_path: str, results_path: str, quarantine_path: str) -> None:
    """Write one posting per successful deposit, each batch's succeeded and failed users, and batches that can't be posted.

    All three are written anew from ``batches``, so a rerun posts nothing twice.
    """
    postings = deposit_postings(batches).persist()
    try:
        write_table(postings.filter("succeeded").drop("succeeded"), postings_path)
        users = lambda which: F.array_sort(F.collect_set(F.when(which, F.col("user_id"))))
        write_table(postings.groupBy("process_batch_no").agg(
            users(F.col("succeeded")).alias("succeeded_users"), users(~F.col("succeeded")).alias("failed_users")), results_path)
    finally:
        postings.unpersist()
    number = F.when(F.trim("data.processBatchNo") != "", F.col("data.processBatchNo"))
    conflicts = numbered_batches(batches).filter("conflict").select(F.col("process_batch_no").alias("_number"))
    accepted = with_checks(batches).filter(F.col("reason").isNull()).select(*batches.columns)
    write_table(accepted.join(conflicts, number.eqNullSafe(F.col("_number")), "left_semi"), quarantine_path)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

DEPOSIT_BATCH_VALIDATE_SQL = """
WITH b AS (
  SELECT *, list_transform(data.depositRequests, lambda r: r.userId) AS users FROM deposit_batches
), d AS (
  SELECT *,
         list_min(list_filter(range(2, len(users) + 1),
                  lambda i: users[i] IS NOT NULL AND list_contains(list_slice(users, 1, i - 1), users[i]))) AS dup_pos
  FROM b
), r AS (
  SELECT *, CASE WHEN clientId IS NULL OR regexp_full_match(clientId, '\\s*') THEN 'client'
                 WHEN ip IS NULL OR regexp_full_match(ip, '\\s*') THEN 'ip'
                 WHEN requestTime IS NULL THEN 'time'
                 WHEN data IS NULL THEN 'data'
                 WHEN dup_pos IS NOT NULL THEN 'duplicate_user' END AS reason
  FROM d
)
SELECT clientId AS client_id, requestTime AS request_time, data.processBatchNo AS process_batch_no,
       CAST(len(data.depositRequests) AS INTEGER) AS request_count,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN dup_pos IS NOT NULL THEN users[dup_pos] END AS first_duplicate_user
FROM r
"""

FLATTEN_DEPOSITS_SQL = """
SELECT clientId AS client_id, data.processBatchNo AS process_batch_no,
       CAST(generate_subscripts(data.depositRequests, 1) - 1 AS INTEGER) AS pos,
       unnest(data.depositRequests).userId AS user_id, unnest(data.depositRequests).amount AS amount
FROM deposit_batches WHERE len(data.depositRequests) > 0
"""

DEPOSIT_LEDGER_SQL = f"""
WITH checked AS (
  SELECT d.data, v.status
  FROM (SELECT *, row_number() OVER () AS k FROM deposit_batches) d
  JOIN (SELECT *, row_number() OVER () AS k FROM ({DEPOSIT_BATCH_VALIDATE_SQL})) v USING (k)
), batches AS (
  SELECT data.processBatchNo AS number, any_value(data) AS data FROM checked
  WHERE status = 'accepted' AND trim(data.processBatchNo) <> ''
  GROUP BY 1 HAVING count(DISTINCT CAST(data AS VARCHAR)) = 1
), deposits AS (SELECT unnest(data.depositRequests) AS r FROM batches)
SELECT trim(r.userId) AS user_id, count(*) AS deposit_count, CAST(sum(r.amount) AS DECIMAL(38,0)) AS total_amount
FROM deposits WHERE r.amount > 0 AND trim(r.userId) <> '' GROUP BY 1
"""
