"""Mix sources to target weights by hierarchical budgeting.

A token budget flows down a tree of domains, languages and sources. A branch
that cannot use its share leaves the rest to its siblings; only what all of
them cannot use goes to the branches beside their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import set_aside, stored

#: The shuffled order has 60-bit keys. A leaf's cut is searched twelve bits at a time.
KEY_BITS = 60
STEP_BITS = 12


def leaf_budgets(leaves: DataFrame, levels: list[str], epochs: int, budget: float | None = None) -> DataFrame:
    """``leaves`` with ``budget``, the tokens each leaf has to give.

    ``leaves`` has one row per leaf: the ``levels`` from the root down, its
    ``tokens`` and its ``weight`` among all leaves. A leaf can give its tokens
    ``epochs`` times. ``budget`` is the total, by default all tokens once; a
    total beyond what the leaves can give is cut to that. Weights are positive.
    """
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    tree = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs))).withColumn("_given", F.lit(float(budget)))
    for depth in range(len(levels)):
        parent, node = levels[:depth], levels[:depth + 1]
        branches = tree.groupBy(*node).agg(F.sum("room").alias("_room"), F.sum("weight").alias("_weight"),
                                           F.first("_given").alias("_total"))
        # Branches fill up in the order of room per weight. A branch is full if its share of what
        # the fuller ones leave over exceeds its room; the others divide the rest by weight.
        family = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(F.col("_room") / F.col("_weight"), *node)
        before = family.rowsBetween(Window.unboundedPreceding, -1)
        onward = family.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        level = (F.col("_total") - F.coalesce(F.sum("_room").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
        filled = branches.withColumn("_level", level)
        full = F.col("_level") * F.col("_weight") >= F.col("_room")
        rest = F.max(F.when(~full, F.col("_level"))).over(Window.partitionBy(*(parent or [F.lit(0)])))
        shares = filled.select(*(F.col(c).alias(f"_{c}") for c in node),
                               F.when(full, F.col("_room")).otherwise(rest * F.col("_weight")).alias("_share"))
        same = F.lit(True)
        for c in node:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        tree = tree.join(shares, same).select(*leaves.columns, "room", F.col("_share").alias("_given"))
    return tree.select(*leaves.columns, F.col("_given").alias("budget"))


def _prefixes(docs: DataFrame) -> DataFrame:
    """``leaf, cut``: the last shuffled key that each leaf's partial epoch takes.

    ``docs`` has ``leaf, key, tokens`` and ``left``, the tokens to take. Each
    pass sums the tokens of up to 4096 ranges of keys per leaf and goes on in
    the range where the sum reaches ``left``, until that range is short enough
    to be walked document by document.
    """
    inside, bits = docs, KEY_BITS
    while True:
        bits -= STEP_BITS
        span = F.shiftright("key", bits)
        sums = inside.groupBy("leaf", span.alias("span")).agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("docs"), F.first("left").alias("left"))
        along = Window.partitionBy("leaf").orderBy("span")
        before = F.coalesce(F.sum("tokens").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        found = stored(
            sums.withColumn("before", before).where("before < left and before + tokens >= left")
            .select(F.col("leaf").alias("_leaf"), F.col("span").alias("_span"), "docs",
                    (F.col("left") - F.col("before")).alias("_left")), "spans")
        inside = (inside.join(found.drop("docs"), (F.col("leaf") == F.col("_leaf")) & (span == F.col("_span")))
                  .select("leaf", "key", "tokens", F.col("_left").alias("left")))
        if not bits or (found.agg(F.max("docs")).first()[0] or 0) <= 1 << STEP_BITS:
            break
    walk = Window.partitionBy("leaf").orderBy("key").rangeBetween(Window.unboundedPreceding, -1)
    # The document that crosses the budget is taken if at least half of it fits.
    fits = F.coalesce(F.sum("tokens").over(walk), F.lit(0)) + F.col("tokens") / 2 <= F.col("left")
    return inside.withColumn("fits", fits).groupBy("leaf").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), F.min("key") - 1).alias("cut"))


def mixed(docs: DataFrame, levels: dict[str, Column], tokens: Column, temperature: float = 0.7, epochs: int = 4,
          budget: float | None = None, seed: int = 23, id_col: str = "doc_id", epoch_col: str = "epoch") -> DataFrame:
    """``docs`` mixed to target weights, with the epoch of each copy in ``epoch_col``.

    ``levels`` names the tree from the root down and says how a document
    finds its branch. A leaf's target weight is its number of tokens to the
    power ``temperature``, so small sources are raised and large ones
    lowered. A leaf gives whole epochs first, then the start of a freshly
    shuffled one, as close to its budget as whole documents come. No leaf gives
    more than ``epochs`` epochs.

    Null branches are branches of their own. Documents without tokens take
    nothing from a budget and stay, once. Repeated rows share a place in the
    shuffled order and are taken together.
    """
    names = {name: f"_level{i}" for i, name in enumerate(levels)}
    branch = F.struct(*(column.alias(names[name]) for name, column in levels.items()))
    aside = set_aside(docs)
    placed = docs.select(*aside.columns, F.col(id_col).alias("_id"), branch.alias("_branch"),
                         F.coalesce(tokens.cast("long"), F.lit(0)).alias("_tokens"))
    narrow = stored(placed.select(F.col("_id").alias("id"), "_branch.*", F.col("_tokens").alias("tokens")), "tokens")
    leaves = (narrow.where("tokens > 0").groupBy(*names.values()).agg(F.sum("tokens").alias("tokens"))
              .withColumn("weight", F.pow("tokens", F.lit(temperature))))
    shares = leaf_budgets(stored(leaves, "leaves"), list(names.values()), epochs, budget)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    leaves = stored(shares.select(
        F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in names.values())).alias("_leaf"),
        whole.alias("_whole"), (F.col("budget") - whole * F.col("tokens")).alias("_left")), "budgets")

    def leaf_of(prefix: str) -> Column:
        return F.xxhash64(*(F.coalesce(F.col(prefix + c).cast("string"), F.lit("\0")) for c in names.values()))

    def key_of(name: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_whole", name), 64 - KEY_BITS)

    partial = (narrow.where("tokens > 0").withColumn("leaf", leaf_of("")).join(leaves.where("_left >= 1"), F.expr("leaf = _leaf"))
               .select("leaf", key_of("id").alias("key"), "tokens", F.col("_left").alias("left")))
    cuts = _prefixes(partial).withColumnRenamed("leaf", "_leaf")
    plan = stored(leaves.join(cuts, "_leaf", "left").select(
        F.col("_leaf").alias("_of"), "_whole", F.coalesce("cut", F.lit(-1)).alias("_cut")), "plan")
    copies = F.when(F.col("_tokens") == 0, 1).otherwise(F.col("_whole") + (key_of("_id") <= F.col("_cut")).cast("int"))
    return (placed.join(plan, leaf_of("_branch.") == F.col("_of"), "left").withColumn("_copies", copies)
            .where("_copies > 0").select(*aside.back(but=epoch_col), F.explode(F.sequence(F.lit(1), "_copies")).alias(epoch_col)))
