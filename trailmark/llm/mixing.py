"""Mixing sources to target weights by hierarchical budgeting.

Documents hang on a tree of domain, language and source. A token budget is
divided from the root down by the weights of the branches. A branch that cannot
use its share leaves the rest to its siblings, by their weights; only what all
siblings together cannot use goes back to the level above.

A leaf reads its documents in seeded epochs: every epoch has its own order, all
epochs but the last are taken whole, and the last up to the leaf's budget. So a
small source is repeated at most ``max_epochs`` times and a large one is cut.

A null in a tree column counts as the empty name. Null and empty texts have no
tokens; they come along in whole epochs and in the part of the last one that
they fall into. Equal rows share a place in the order and are taken together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.lookup import bounded_broadcast
from trailmark.llm.texts import free_name, read_table
from trailmark.session import shared_root

BINS = 4096  # the part of a leaf that is sorted to find where its budget ends is one bin of its documents

#: Shares of the branches, by path; a branch that is not listed has weight 1.
WEIGHTS = {"long": 1.0, "short": 1.0, "long/en": 3.0, "short/en": 3.0}


def text_form(text: str = "text", long_chars: int = 5000) -> Column:
    """Domain of a document: long-form (articles, books) or short-form text."""
    return F.when(F.coalesce(F.length(text), F.lit(0)) >= long_chars, "long").otherwise("short")


def _weight(path: Sequence[str], weights: Mapping[str, float]) -> Column:
    """The weight of the branch that the columns ``path`` lead to."""
    weight, name = F.lit(1.0), F.concat_ws("/", *path)
    for branch, value in weights.items():
        if branch.count("/") + 1 == len(path):
            weight = F.when(name == branch, float(value)).otherwise(weight)
    return weight


def _share(nodes: DataFrame, parents: list[str], node: str, weights: Mapping[str, float]) -> DataFrame:
    """Divide ``budget`` of each parent among its ``node`` branches, none above its ``most``.

    Branches are ordered by how soon they are full. The first ones that cannot
    use the share that falls to them get all they can; the others divide the
    rest by weight.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    by_need = family.orderBy(F.col("most") / F.col("weight"), node)
    ahead = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(ahead), F.lit(0))) / F.sum("weight").over(onward)
    shared = nodes.withColumn("weight", _weight([*parents, node], weights)).withColumn("level", level)
    full = F.col("most") <= F.col("level") * F.col("weight")
    # The first branch that does not fill up has the highest level of those, and it holds for all of them.
    rest = F.max(F.when(~full, F.col("level"))).over(family)
    return shared.withColumn("budget", F.when(full, F.col("most").cast("double")).otherwise(rest * F.col("weight"))).drop("weight", "level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``) with the ``budget`` of each. Those below a branch of weight 0 are left out."""
    given = None
    for depth in range(1, len(levels) + 1):  # first of all, or the branches above would count on what these can use
        leaves = leaves.filter(_weight(levels[:depth], weights) > 0)
    for i, node in enumerate(levels):
        parents = list(levels[:i])
        nodes = leaves.groupBy(*parents, node).agg((F.sum("tokens") * max_epochs).alias("most"))
        nodes = nodes.join(given, parents) if parents else nodes.withColumn("budget", F.lit(float(budget)))
        given = _share(nodes, parents, node, weights).select(*parents, node, "budget")
    return leaves.join(given, list(levels))


def mix(
    docs: DataFrame,
    tree: Mapping[str, Column],
    weights: Mapping[str, float] = WEIGHTS,
    budget: float | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    into: str = "epoch",
) -> DataFrame:
    """The chosen documents, one row for each epoch that takes them, with the epoch's number in ``into``.

    ``tree`` names the levels, root first. ``budget`` is in words and defaults to
    the size of the corpus, which balances sources without growing or shrinking it.
    """
    spark = docs.sparkSession
    shared_root(spark)
    levels = [free_name(docs, f"level_{i}") for i in range(len(tree))]
    branches = {name: F.coalesce(c.cast("string"), F.lit("")) for name, c in zip(levels, tree.values(), strict=True)}
    identity = F.xxhash64(F.lit(seed), "doc_id", "text")
    narrow = docs.select(
        *(c.alias(name) for name, c in branches.items()),
        identity.alias("identity"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("tokens"),
    ).checkpoint()
    leaves = narrow.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    plan = (
        leaf_budgets(leaves, levels, weights, budget, max_epochs)
        .withColumn("whole", whole)
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
        .drop("tokens", "budget")
        .checkpoint()
    )

    # Where the last epoch of a leaf ends: first the bin, by sums of all bins, then the place within it.
    place = F.xxhash64("identity", "whole")
    # A leaf may hold a third of all documents, so these are not dealt out by leaf while the plan is small.
    placed = narrow.join(bounded_broadcast(plan), levels).withColumn("place", place).withColumn("bin", F.shiftright("place", 64 - BINS.bit_length() + 1))
    leaf = Window.partitionBy(*levels)
    so_far = F.sum("tokens").over(leaf.orderBy("bin"))
    bins = placed.groupBy(*levels, "bin").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest")).withColumn("so_far", so_far)
    last = bins.filter("so_far > rest").groupBy(*levels).agg(F.min_by(F.struct("bin", (F.col("so_far") - F.col("tokens")).alias("before")), "bin").alias("cut"))
    in_last = placed.join(bounded_broadcast(last, bound_by=plan), levels).filter("bin = cut.bin")
    upto = F.sum("tokens").over(leaf.orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    beyond = in_last.withColumn("upto", upto).filter("cut.before + upto > rest").groupBy(*levels).agg(F.min("place").alias("end"))

    times, whole, end = (free_name(docs, name) for name in ("times", "whole", "end"))
    ends = plan.join(beyond, levels, "left").select(*levels, F.col("whole").alias(whole), F.col("end").alias(end))
    tagged = docs.withColumns(branches).join(bounded_broadcast(ends, bound_by=plan), levels)
    # A leaf without an end uses its whole budget in whole epochs.
    more = F.coalesce((F.xxhash64(identity, whole) < F.col(end)).cast("int"), F.lit(0))
    return (
        tagged.withColumn(times, F.col(whole) + more)
        .filter(F.col(times) > 0)
        .select(*(docs.columns), F.explode(F.sequence(F.lit(0), F.col(times) - 1)).alias(into))
    )


def document_tree() -> dict[str, Column]:
    return {"domain": text_form(), "language": F.col("lang"), "source": F.col("source")}


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a balanced training run reads, and in which epochs."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, document_tree()).select("doc_id", text_form().alias("domain"), "lang", "source", "epoch")


def balance_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents, cut and repeated so that the sources have their target weights."""
    epoch = free_name(docs, "epoch")
    return mix(docs, document_tree(), into=epoch).drop(epoch)
