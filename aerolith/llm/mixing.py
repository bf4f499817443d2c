"""Mixing of sources to target weights under a token budget.

Weights run down a tree of domains, languages and sources. Each node's budget is divided among its
children by weight. A child that can't use its share, as it has too few tokens, leaves the
remainder to its siblings, and only what all of them can't use goes back to their parent's
siblings. Every source then contributes whole passes over its documents and those of one more pass that
still fit, each pass in an order of its own that a seed fixes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, stored

LEVELS = ("domain", "lang", "source")
SLICES = 1024       # into which a pass is cut, so that no task orders all documents of a source
SEED = 17
# Weights of the default mixture. Sources without a domain belong to "other"; names without a weight have 1.
DOMAINS = {"src0": "crawl", "src1": "books", "src2": "books", "src3": "books", "src4": "reference", "src5": "reference",
           "src6": "forums", "src7": "forums"}
WEIGHTS = {"domain": {"crawl": 3.0, "books": 2.0, "reference": 2.0, "forums": 1.0, "other": 4.0},
           "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, "source": {}}


def _lookup(column: Column, names: dict, default) -> Column:
    found = F.lit(default)
    for name, value in names.items():
        found = F.when(column == name, F.lit(value)).otherwise(found)
    return found


def count_tokens(text: Column) -> Column:
    """Words of a text and one end mark; 1 for a NULL or empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def divide(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Children are filled in the order in which a rising common level (budget per weight) would fill them.
    The level at which the budget is used up is the highest one reached on the way.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    filled = siblings.orderBy(F.col("capacity") / F.col("weight"), name)
    before = F.coalesce(F.sum("capacity").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (nodes.withColumn("level", (F.col("budget") - before) / weights)
            .withColumn("level", F.max("level").over(siblings))
            .withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("level")))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], share: float, max_epochs: int) -> DataFrame:
    """The token budget of each source: LEVELS, ``supply`` (its tokens) and ``budget``.

    The whole budget is ``share`` of all tokens. A weight of 0 leaves a node out.
    """
    rated = leaves.withColumn("capacity", F.col("supply") * max_epochs)
    for level in LEVELS:
        rated = rated.withColumn(f"{level}_weight", _lookup(F.col(level), weights.get(level, {}), 1.0).cast("double"))
    rated = rated.where(" and ".join(f"{level}_weight > 0" for level in LEVELS))
    budgets = leaves.agg((F.sum("supply") * share).alias("budget"))
    for depth, level in enumerate(LEVELS):
        parents = list(LEVELS[:depth])
        nodes = rated.groupBy(*parents, level).agg(F.sum("capacity").alias("capacity"),
                                                   F.first(f"{level}_weight").alias("weight"))
        nodes = nodes.join(budgets, parents) if parents else nodes.join(F.broadcast(budgets))  # one row
        budgets = divide(nodes, parents, level).select(*parents, level, "budget")
    return leaves.join(budgets, list(LEVELS))


def fill(waiting: DataFrame) -> Iterator[DataFrame]:
    """Documents that fill the ``rest`` of each source's budget, in the order of ``slice`` and ``place``.

    Each turn takes documents up to the first that would exceed the rest. Those that are too long for what then
    remains are left out, and the next turn goes on behind them, until nothing fits.
    """
    earlier = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*LEVELS, "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    waiting = stored(waiting.where("tokens <= rest"), "waiting")
    while not waiting.isEmpty():
        slices = waiting.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("slice_tokens"))
        slices = slices.select(*LEVELS, "slice", F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)).alias("before"))
        placed = stored(waiting.join(slices, [*LEVELS, "slice"])
                        .withColumn("used", F.col("before") + F.sum("tokens").over(within)).drop("before"), "placed")
        taken = placed.where("used <= rest")
        yield taken
        sums = taken.groupBy(*LEVELS).agg(F.max("used").alias("taken"))
        waiting = stored(placed.where("used > rest").join(sums, list(LEVELS))
                         .withColumn("rest", F.col("rest") - F.col("taken")).drop("used", "taken")
                         .where("tokens <= rest"), "waiting")


def mix_sources(docs: DataFrame, domains: dict[str, str] = DOMAINS, weights: dict = WEIGHTS, share: float = 0.9,
                max_epochs: int = 2, seed: int = SEED) -> DataFrame:
    """Draw documents so that sources come close to their target weights.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored, and a NULL lang or source is
    called "unknown". Returns doc_id, domain, lang, source, tokens and epoch: a document has a row for each
    pass that includes it, up to ``max_epochs``. The last pass of a source leaves out documents that would exceed
    the budget. Repeated rows are drawn each.
    """
    source = F.coalesce("source", F.lit("unknown"))
    counted = stored(docs.select(F.col("doc_id").cast("long"), _lookup(source, domains, "other").alias("domain"),
                                 F.coalesce("lang", F.lit("unknown")).alias("lang"), source.alias("source"),
                                 count_tokens(F.col("text")).alias("tokens")), "token-counts")
    leaves = stored(counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply")), "sources")
    budgets = leaf_budgets(leaves, weights, share, max_epochs).select(
        *LEVELS, F.floor(F.col("budget") / F.col("supply") + 1e-9).alias("passes"), "budget", "supply")
    drawn = stored(counted.join(budgets, list(LEVELS)), "sources-and-budgets")
    whole = drawn.where("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))))

    last = (drawn.withColumn("rest", F.col("budget") - F.col("passes") * F.col("supply"))
            .withColumn("epoch", (F.col("passes") + 1).cast("int"))
            .withColumn("place", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
            .withColumn("slice", F.pmod("place", F.lit(SLICES))))
    columns = ["doc_id", *LEVELS, "tokens", "epoch"]
    rows = whole.select(columns)
    for part in fill(last.select(*columns, "place", "slice", "rest")):
        rows = rows.unionAll(part.select(columns))
    return rows


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the default mixture draws from all documents."""
    return mix_sources(documents(spark, folder))
