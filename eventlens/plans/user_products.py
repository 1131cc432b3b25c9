"""User purchase rows exported from CSV: nested roll-ups, price texts and user lists per type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["user_id", "product_type", "product_id", "product_name", "product_price"]


def drop_headers(rows: DataFrame) -> DataFrame:
    """Remove header lines read as data: rows whose every column holds its own name."""
    is_header = None
    for c in COLUMNS:
        cond = F.col(c).eqNullSafe(F.lit(c))
        is_header = cond if is_header is None else is_header & cond
    return rows.filter(~is_header)


def user_product_nest(rows: DataFrame) -> DataFrame:
    """Per user: one entry per product type (NULL first), each listing its products sorted, repeats kept."""
    data = drop_headers(rows)
    per_type = data.groupBy("user_id", "product_type").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "product_name", "product_price"))).alias("products"))
    return per_type.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("product_type", "products"))).alias("types"))


def nested_list_project(rows: DataFrame) -> DataFrame:
    """Per user: products in (type, id, name, price) order and all prices joined, each followed by '##'."""
    data = drop_headers(rows)
    grouped = data.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("product_type", "product_id", "product_name", "product_price"))).alias("products"))
    text = F.array_join(F.transform("products", lambda p: F.concat(F.coalesce(p["product_price"], F.lit("null")),
                                                                   F.lit("##"))), "")
    return grouped.select("user_id", "products", text.alias("price_text"))


def key_list(rows: DataFrame) -> DataFrame:
    """Per product type (NULL its own group): distinct users as '(a, b, c)' and their number."""
    data = drop_headers(rows)
    users = F.sort_array(F.collect_set("user_id"))
    return data.groupBy("product_type").agg(users.alias("_u")).select(
        "product_type", F.size("_u").cast("bigint").alias("user_count"),
        F.concat(F.lit("("), F.array_join("_u", ", "), F.lit(")")).alias("users"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

USER_PRODUCT_ROWS_CTE = """
data AS (
  SELECT * FROM user_product_rows
  WHERE NOT (user_id IS NOT DISTINCT FROM 'user_id' AND product_type IS NOT DISTINCT FROM 'product_type'
             AND product_id IS NOT DISTINCT FROM 'product_id' AND product_name IS NOT DISTINCT FROM 'product_name'
             AND product_price IS NOT DISTINCT FROM 'product_price')
)
"""

USER_PRODUCT_NEST_SQL = "WITH " + USER_PRODUCT_ROWS_CTE + """
, per_type AS (
  SELECT user_id, product_type,
         list(struct_pack(product_id := product_id, product_name := product_name, product_price := product_price)
              ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, product_price NULLS FIRST) AS products
  FROM data GROUP BY user_id, product_type
)
SELECT user_id, list(struct_pack(product_type := product_type, products := products)
                     ORDER BY product_type NULLS FIRST) AS types
FROM per_type GROUP BY user_id
"""

NESTED_LIST_PROJECT_SQL = "WITH " + USER_PRODUCT_ROWS_CTE + """
SELECT user_id,
       list(struct_pack(product_type := product_type, product_id := product_id, product_name := product_name,
                        product_price := product_price)
            ORDER BY product_type NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
                     product_price NULLS FIRST) AS products,
       string_agg(coalesce(product_price, 'null') || '##', ''
                  ORDER BY product_type NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
                           product_price NULLS FIRST) AS price_text
FROM data GROUP BY user_id
"""

KEY_LIST_SQL = "WITH " + USER_PRODUCT_ROWS_CTE + """
SELECT product_type, count(DISTINCT user_id) AS user_count,
       '(' || coalesce(string_agg(DISTINCT user_id, ', ' ORDER BY user_id), '') || ')' AS users
FROM data GROUP BY product_type
"""
