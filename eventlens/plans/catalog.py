"""Product catalogue jobs: category lookup, change feed, union of sources, order allocation.

The category table is a fixed, small dimension (tens of rows) and is
broadcast; products, changes and order requests are treated as large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.running import prefix_aggregate, running_count

MONEY = "decimal(10,2)"


def join_inner_left(product: DataFrame, category: DataFrame) -> DataFrame:
    """Each product with its category by category id, products with an unknown category kept.

    ``category`` is small enough for Spark to broadcast it by its own size check.
    """
    c = category.select(F.col("category_id").alias("_cid"), F.col("name").alias("category_name"),
                        F.col("description").alias("category_description"), F.lit(True).alias("_hit"))
    joined = product.join(c, product["category_id"] == c["_cid"], "left")
    return joined.select("id", "product_id", "category_id", F.coalesce("_hit", F.lit(False)).alias("matched"),
                         "category_name", "category_description")


def union_products(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Catalogue products stacked with products newly inserted by the change feed, duplicates kept."""
    cols = ["product_id", "name", "price", "category_id"]
    a = product.select(F.lit("product").alias("source"), *cols)
    b = changes.filter(F.col("op").isin("insert", "insert_defaults")).select(F.lit("change").alias("source"), *cols)
    return a.unionByName(b)


# ---------------------------------------------------------------- change feed

SNAPSHOT_COLUMNS = ["id", "product_id", "name", "description", "price", "category_id", "updated"]


def classify_changes(changes: DataFrame) -> DataFrame:
    """Each change with ``reason`` NULL when it can be applied, else why it is quarantined."""
    op = F.col("op")
    needs_fields = op.isin("insert", "insert_defaults", "update")
    missing = F.col("name").isNull() | F.col("category_id").isNull()
    known = op.isin("insert", "insert_defaults", "update", "update_nonnull", "delete")
    reason = (F.when(~known | op.isNull(), F.lit("unknown_op"))
              .when(needs_fields & missing, F.lit("missing_required_field")))
    return changes.withColumn("reason", reason)


def apply_changes(product: DataFrame, changes: DataFrame, first_new_id: int) -> DataFrame:
    """The product table after applying the change feed in change_id order.

    Each row has a birth point (-1 for rows of the old snapshot, the
    change_id for inserted rows). A row survives when it was born after the
    product's last delete. A field takes the value of the product's last
    change that sets it when that change came after the row's birth, else
    keeps its own. So only per-product maxima are needed, aggregated
    map-side, and one join of rows with a table of one row per product.
    New rows get id ``first_new_id + change_id``.
    """
    valid = classify_changes(changes).filter(F.col("reason").isNull())
    op = F.col("op")
    is_update = op == "update"
    is_partial = op == "update_nonnull"

    def setter(field: str):
        sets = is_update | (is_partial & F.col(field).isNotNull())
        return F.max(F.when(sets, F.struct(F.col("change_id").alias("c"), F.col(field).alias("v")))).alias(f"_set_{field}")

    fields = ["name", "description", "price", "category_id"]
    per_product = valid.groupBy(F.col("product_id").alias("_pid")).agg(
        F.max(F.when(op == "delete", F.col("change_id"))).alias("_deleted"),
        F.max(F.when(is_update | is_partial, F.struct(F.col("change_id").alias("c"),
                                                      F.col("changed_at").alias("v")))).alias("_touched"),
        *[setter(f) for f in fields])

    old = product.select("id", "product_id", *fields, "updated", F.lit(-1).cast("bigint").alias("_born"))
    inserts = valid.filter(op.isin("insert", "insert_defaults"))
    defaults = op == "insert_defaults"
    new = inserts.select(
        (F.lit(first_new_id) + F.col("change_id")).cast("bigint").alias("id"), "product_id", "name",
        F.when(defaults, F.coalesce("description", F.lit(""))).otherwise(F.col("description")).alias("description"),
        F.when(defaults, F.coalesce("price", F.lit(0).cast(MONEY))).otherwise(F.col("price")).alias("price"),
        "category_id", F.col("changed_at").alias("updated"), F.col("change_id").alias("_born"))
    rows = old.unionByName(new)
    joined = rows.join(per_product, rows["product_id"] == per_product["_pid"], "left")
    alive = joined.filter(F.col("_deleted").isNull() | (F.col("_born") > F.col("_deleted")))

    def current(field: str):
        s = F.col(f"_set_{field}")
        return F.when(s.isNotNull() & (s["c"] > F.col("_born")), s["v"]).otherwise(F.col(field)).alias(field)

    touched = F.col("_touched")
    updated = F.when(touched.isNotNull() & (touched["c"] > F.col("_born")), touched["v"]).otherwise(F.col("updated"))
    return alive.select("id", "product_id", *[current(f) for f in fields], updated.alias("updated")).select(
        *SNAPSHOT_COLUMNS)


def next_free_id(product: DataFrame) -> int:
    """One more than the largest id of the snapshot (a single aggregated number)."""
    top = product.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def product_apply_changes(product: DataFrame, changes: DataFrame) -> DataFrame:
    """New snapshot of the product table; new rows are numbered after the old snapshot's largest id."""
    return apply_changes(product, changes, next_free_id(product))


def write_snapshot(product: DataFrame, changes: DataFrame, snapshot_path: str, quarantine_path: str) -> None:
    """Write the new snapshot to its own folder (the old one is only read) and the rejected changes.

    The same inputs always give the same snapshot, ids included.
    """
    product_apply_changes(product, changes).write.mode("overwrite").parquet(snapshot_path)
    classify_changes(changes).filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


# ---------------------------------------------------------------- order allocation

LINE_COLUMNS = ["request_id", "line_no", "user_id", "category_id", "product_id", "quantity", "price"]


def ranked_products(product: DataFrame, id_bucket: int = 10_000) -> DataFrame:
    """Products of each category ranked from 1 by (product_id, id).

    The rank is a running count per category over product-id buckets (see
    :mod:`eventlens.operators.running`), so a category holding a large share
    of the catalogue is ranked by many tasks.
    """
    chunk = F.floor(F.col("product_id") / id_bucket).cast("bigint")
    ranked = prefix_aggregate(product.select("category_id", "product_id", "id", "price"), ["category_id"],
                              ["product_id", "id"], [running_count("rank")], chunk)
    return ranked.select("category_id", "product_id", "price", "rank")


def _items(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "user_id", F.posexplode("items").alias("item_pos", "item")).select(
        "request_id", "user_id", "item_pos", F.col("item.category_id").alias("category_id"),
        F.col("item.quantity").alias("q"))


def allocate(requests: DataFrame, product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines and quarantined requests.

    For quantity q over a category of n products: the first min(q, n)
    products get one unit each, and when q > n the last of them gets
    q - n + 1. Each item is expanded to its min(q, n) ranks and joined on
    (category, rank), so a popular category's products are matched one to
    one instead of fanned out to every item.
    """
    ranked = ranked_products(product)
    sizes = product.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    # One window over a request's few items marks the whole request, without a second scan of them.
    bad_item = F.col("category_id").isNull() | F.col("n").isNull()
    items = _items(requests).join(sizes, "category_id", "left").withColumn(
        "_bad", F.max(bad_item).over(Window.partitionBy("request_id")))
    bad_requests = items.filter("_bad").select("request_id").distinct()
    good_items = items.filter(~F.col("_bad") & (F.col("q") > 0))
    take = F.least(F.col("q"), F.col("n"))
    expanded = good_items.select("request_id", "user_id", "item_pos", "category_id", "q", "n",
                                 F.explode(F.sequence(F.lit(1).cast("bigint"), take.cast("bigint"))).alias("rank"))
    lines = expanded.join(ranked.select("category_id", "rank", "product_id", "price"), ["category_id", "rank"])
    quantity = F.when((F.col("q") > F.col("n")) & (F.col("rank") == F.col("n")), F.col("q") - F.col("n") + 1).otherwise(1)
    w = Window.partitionBy("request_id").orderBy("item_pos", "rank")
    out = lines.select("request_id", F.row_number().over(w).cast("int").alias("line_no"), "user_id", "category_id",
                       "product_id", quantity.cast("int").alias("quantity"), "price")
    quarantined = requests.join(bad_requests, "request_id", "left_semi")
    return out, quarantined


def order_allocation(requests: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines of the requests that name only known categories."""
    return allocate(requests, product)[0]


def order_totals(requests: DataFrame, lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One total per accepted request: sum of price x quantity, NULL price counting as 0."""
    per = lines.groupBy("request_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0).cast(MONEY)) * F.col("quantity")).alias("total_price"))
    accepted = requests.join(quarantined.select("request_id"), "request_id", "left_anti").select("request_id",
                                                                                              "user_id")
    return accepted.join(per, "request_id", "left").select(
        "request_id", "user_id", F.coalesce("total_price", F.lit(0)).cast("decimal(20,2)").alias("total_price"))


def write_allocation(requests: DataFrame, product: DataFrame, lines_path: str, totals_path: str,
                     quarantine_path: str) -> None:
    """Write order lines, one total per accepted request, and the quarantined requests."""
    lines, quarantined = allocate(requests, product)
    lines = lines.persist()
    try:
        lines.write.mode("overwrite").parquet(lines_path)
        order_totals(requests, lines, quarantined).write.mode("overwrite").parquet(totals_path)
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    finally:
        lines.unpersist()


def weighted_average_price(lines: DataFrame) -> DataFrame:
    """Per user: lines, and sum(price x quantity) / sum(quantity) over lines with both set (NULL if 0)."""
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    num = F.sum(F.when(both, F.col("price") * F.col("quantity")))
    den = F.sum(F.when(both, F.col("quantity").cast("bigint")))
    return lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.try_divide(num.cast("double"), den.cast("double")).alias("weighted_avg"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

JOIN_INNER_LEFT_SQL = """
SELECT p.id, p.product_id, p.category_id, c.category_id IS NOT NULL AS matched, c.name AS category_name,
       c.description AS category_description
FROM product p LEFT JOIN category c ON p.category_id = c.category_id
"""

UNION_PRODUCTS_SQL = """
SELECT 'product' AS source, product_id, name, price, category_id FROM product
UNION ALL
SELECT 'change', product_id, name, price, category_id FROM product_changes WHERE op IN ('insert', 'insert_defaults')
"""

ORDER_LINES_CTE = """
ranked AS (
  SELECT category_id, product_id, price,
         row_number() OVER (PARTITION BY category_id ORDER BY product_id, id) AS rank,
         count(*) OVER (PARTITION BY category_id) AS n
  FROM product
), items AS (
  SELECT request_id, user_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_pos
  FROM order_requests
), sized AS (
  SELECT i.request_id, i.user_id, i.item_pos, i.item.category_id AS category_id, i.item.quantity AS q, s.n
  FROM items i LEFT JOIN (SELECT DISTINCT category_id, n FROM ranked) s ON i.item.category_id = s.category_id
), bad AS (
  SELECT DISTINCT request_id FROM sized WHERE category_id IS NULL OR n IS NULL
), order_lines AS (
  SELECT s.request_id,
         CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY s.item_pos, r.rank) AS INTEGER) AS line_no,
         s.user_id, s.category_id, r.product_id,
         CAST(CASE WHEN s.q > s.n AND r.rank = s.n THEN s.q - s.n + 1 ELSE 1 END AS INTEGER) AS quantity, r.price
  FROM sized s JOIN ranked r ON r.category_id = s.category_id AND r.rank <= least(s.q, s.n)
  WHERE s.q > 0 AND s.request_id NOT IN (SELECT request_id FROM bad)
)
"""

ORDER_ALLOCATION_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT request_id, line_no, user_id, category_id, product_id, quantity, price FROM order_lines
"""

WEIGHTED_AVERAGE_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT user_id, count(*) AS lines,
       CASE WHEN sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) = 0 THEN NULL
            ELSE CAST(sum(price * quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS DOUBLE)
                 / CAST(sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS DOUBLE) END
         AS weighted_avg
FROM order_lines GROUP BY user_id
"""
