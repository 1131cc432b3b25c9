"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (the shares as they are) and normalised. The exponent is
the largest that reaches a target entropy, unless a source would then repeat
more often than a limit allows; then it is the smallest within the limit. The
weights are realised as passes over each source: as many whole passes as fit
its budget, then one pass over part of it, in an order permuted by block.

Only sums per source reach the driver, never a row per source or document. A
source that holds a third of the corpus is cut into blocks of documents, and
budgets run over the blocks' totals; only the block in which a budget ends is
ordered document by document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import materialise

#: Intervals that one job tests at once; 16 equal four halvings.
SECTIONS = 16


def word_tokens(text: Column) -> Column:
    """Words of a text between ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\f\u000b"))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("bigint")


def _facts(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Per exponent the entropy of the weights (nats) and the most passes over a source, from one aggregation."""
    log = F.log("_share")
    sums = []
    for k, a in enumerate(exponents):
        part = F.exp(log * a)
        sums += [F.sum(part).alias(f"z{k}"), F.sum(part * log).alias(f"s{k}"), F.max(part / F.col("_share")).alias(
            f"high{k}"), F.min(part / F.col("_share")).alias(f"low{k}")]
    row = sources.agg(*sums).first()
    return [(math.log(row[f"z{k}"]) - a * row[f"s{k}"] / row[f"z{k}"], row[f"high{k}"] / row[f"low{k}"])
            for k, a in enumerate(exponents)]


def solve_exponent(sources: DataFrame, target_entropy: float, max_passes: float, tolerance: float = 1e-6) -> float:
    """The exponent for shares in column ``_share``, by bisection with several intervals per job.

    ``target_entropy`` is a fraction of the largest possible entropy. Entropy
    falls and repetition falls as the exponent grows, so one search finds the
    largest exponent with enough entropy and a second, if needed, the smallest
    within ``max_passes`` over the least source per pass over the largest.
    """
    goal = target_entropy * _facts(sources, [0.0])[0][0]

    def search(holds) -> tuple[float, float]:
        """Bounds of the exponent at which ``holds`` turns from true to false."""
        low, high = 0.0, 1.0
        while high - low > tolerance:
            grid = [low + (high - low) * k / SECTIONS for k in range(1, SECTIONS)]
            true = [a for a, fact in zip(grid, _facts(sources, grid), strict=True) if holds(*fact)]
            low, high = (max(true), max(true) + (high - low) / SECTIONS) if true else (low, grid[0])
        return low, high

    entropy, _ = _facts(sources, [1.0])[0]
    exponent = 1.0 if entropy >= goal else search(lambda h, _: h >= goal)[0]
    if _facts(sources, [exponent])[0][1] > max_passes:
        exponent = search(lambda _, passes: passes > max_passes)[1]
    return exponent


def mix_sources(docs: DataFrame, target_entropy: float = 0.95, max_passes: float = 4.0, budget: int | None = None,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 17,
                block_docs: int = 4096) -> DataFrame:
    """The training mixture: per document and pass that takes it (id, source, tokens, pass, weight, position).

    ``budget`` is the number of tokens of the mixture. By default it is the
    smallest that passes over every source at least once, so that no document
    is left out. ``position`` permutes the rows of the mixture: sorting by it
    gives the training order. Rows without a source form a source of their own.
    Documents without tokens go with every pass. Repeated rows count each.
    """
    rows = materialise(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), word_tokens(F.col(text_col)).alias("_tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.coalesce(F.length(text_col), F.lit(0))).alias("_mix")), "mixture-rows")
    sources = materialise(_weights(rows, target_entropy, max_passes, budget, block_docs), "mixture-sources")
    on = F.col("r._source").eqNullSafe(F.col("s._source"))
    placed = rows.alias("r").join(sources.alias("s"), on).select(
        "_id", "r._source", "_tokens", "_mix", "_weight", "_whole", "_part",
        F.pmod(F.xxhash64("_mix"), F.col("_blocks")).alias("_block"))
    # The last, partial pass: whole blocks while the budget lasts, then part of one block.
    blocks = placed.filter("_part > 0").groupBy("_source", "_block", "_part").agg(F.sum("_tokens").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1))
    left = materialise(blocks.select("_source", "_block", "_sum", (F.col("_part") - F.coalesce(before, F.lit(0))).alias(
        "_left")).filter("_left > 0"), "mixture-blocks")
    on = F.col("p._source").eqNullSafe(F.col("b._source")) & (F.col("p._block") == F.col("b._block"))
    met = placed.alias("p").join(left.alias("b"), on, "left").select("p.*", "_sum", "_left")
    order = Window.partitionBy("_source", "_block").orderBy("_mix", "_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = met.filter("_left < _sum").withColumn("_taken", F.coalesce(F.sum("_tokens").over(order), F.lit(0)) < F.col(
        "_left"))
    others = met.filter("_left is null or _left >= _sum").withColumn("_taken", F.col("_left").isNotNull())
    passes = F.col("_whole") + F.col("_taken").cast("int")
    return ends.unionByName(others).filter(passes > 0).select(
        F.col("_id").alias(id_col), F.col("_source").alias(source_col), F.col("_tokens").alias("tokens"),
        F.col("_weight").alias("weight"), F.col("_mix"), F.explode(F.sequence(F.lit(1), passes)).alias("pass")).select(
        id_col, source_col, "tokens", "pass", "weight", F.xxhash64("_mix", "pass").alias("position"))


def _weights(rows: DataFrame, target_entropy: float, max_passes: float, budget: int | None, block_docs: int
             ) -> DataFrame:
    """Per source its weight, whole passes, tokens of the partial pass and number of blocks."""
    sizes = materialise(rows.groupBy("_source").agg(F.sum("_tokens").alias("_size"), F.count(F.lit(1)).alias("_docs")),
                        "source-sizes")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    shares = sizes.withColumn("_share", F.when(F.col("_size") > 0, F.col("_size") / F.lit(max(total, 1))))
    filled = shares.filter("_share > 0")
    if total:
        exponent = solve_exponent(filled, target_entropy, max_passes)
        power = F.exp(F.log("_share") * exponent)
        norm, most = filled.agg(F.sum(power), F.max(F.col("_share") / power)).first()
        weight = F.coalesce(power / norm, F.lit(0.0))
        tokens = budget if budget is not None else norm * most * total
    else:
        weight, tokens = F.lit(0.0), 0
    # A source without any tokens is passed over once.
    goal = F.when(F.col("_size") > 0, F.round(weight * F.lit(float(tokens)) / F.col("_size"), 6)).otherwise(F.lit(1.0))
    return shares.select(
        "_source", weight.alias("_weight"), F.floor(goal).cast("int").alias("_whole"),
        F.floor((goal - F.floor(goal)) * F.col("_size")).cast("bigint").alias("_part"),
        F.greatest(F.lit(1), F.ceil(F.col("_docs") / block_docs)).cast("bigint").alias("_blocks"))
