"""Mixing sources to target weights, over a tree of domains, languages and sources.

The token budget runs down the tree by the weights of the nodes.  A node never
gets more than its documents can give in ``max_epochs`` passes; what it cannot
use goes to its siblings by their weights, and only what a whole branch cannot
use goes to the branches beside it.  Each leaf then takes whole passes over its
documents and, for the rest of its budget, the first documents of one more pass
in that pass's own random order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import free_name, small_table, stored
from cohortlab.operators.sequence import running_totals

Path = tuple[str, ...]


def split_budget(budget: float, room: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """``budget`` split over siblings by weight, none above its room."""
    given = dict.fromkeys(room, 0.0)
    open_ = {k for k in room if room[k] > 0 and weights[k] > 0}
    while open_ and budget > 1e-9:
        unit = budget / sum(weights[k] for k in open_)
        full = {k for k in open_ if room[k] - given[k] <= unit * weights[k]}
        for k in sorted(full or open_):
            more = room[k] - given[k] if full else unit * weights[k]
            given[k] += more
            budget -= more
        if not full:
            break
        open_ -= full
    return given


def leaf_budgets(room: dict[Path, float], weights: dict[Path, float], budget: float) -> dict[Path, float]:
    """Tokens for each leaf.  ``room`` says how many each can give; ``weights`` has
    the weight of a node by its path, 1 where it has none."""
    if set(room) == {()}:
        return {(): min(budget, room[()])}
    below: dict[str, dict[Path, float]] = {}
    for path, tokens in room.items():
        below.setdefault(path[0], {})[path[1:]] = tokens
    given = split_budget(budget, {k: sum(v.values()) for k, v in below.items()}, {k: weights.get((k,), 1.0) for k in below})
    out = {}
    for k, leaves in below.items():
        own = {p[1:]: w for p, w in weights.items() if len(p) > 1 and p[0] == k}
        out |= {(k, *path): tokens for path, tokens in leaf_budgets(leaves, own, given[k]).items()}
    return out


def whole_budget(supply: dict[Path, float], weights: dict[Path, float], max_epochs: int) -> float:
    """The smallest budget that gives every leaf its ``supply``, so one whole pass.
    Nodes of weight 0 get nothing and do not count."""
    if set(supply) == {()}:
        return supply[()]
    below: dict[str, dict[Path, float]] = {}
    for path, tokens in supply.items():
        below.setdefault(path[0], {})[path[1:]] = tokens
    share = {k: weights.get((k,), 1.0) for k in below}
    below = {k: leaves for k, leaves in below.items() if share[k] > 0}
    own = {k: {p[1:]: w for p, w in weights.items() if len(p) > 1 and p[0] == k} for k in below}
    unit = max((whole_budget(leaves, own[k], max_epochs) / share[k] for k, leaves in below.items()), default=0.0)
    return sum(min(unit * share[k], max_epochs * sum(leaves.values())) for k, leaves in below.items())


def mix(
    docs: DataFrame, levels: Sequence, tokens, weights: dict[Path, float], share: float | None = 1.0, max_epochs: int = 4,
    seed: int = 1, epoch: str = "epoch",
) -> DataFrame:
    """Rows of ``docs`` mixed to ``weights``, each as often as it is drawn, with the
    number of the pass in column ``epoch`` (replaced if it exists).

    ``levels`` are the columns of the tree from the top, ``tokens`` counts a row's
    tokens; the budget is ``share`` of all tokens, or with None the smallest that reads
    every leaf whole once, so that no row is left out.  A null level is a node named
    "", a null count is 0.  Rows without tokens come with every whole pass.  What no
    leaf can give is not made up for.  One row for each leaf reaches the driver."""
    docs = docs.drop(epoch)
    row, leaf, size = free_name(docs, "row"), free_name(docs, "leaf"), free_name(docs, "size")
    path = F.array(*(F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in levels))
    count = F.coalesce((F.col(tokens) if isinstance(tokens, str) else tokens).cast("long"), F.lit(0))
    rows = stored(docs.withColumns({row: F.monotonically_increasing_id(), leaf: F.to_json(path), size: count}), "mixing")
    narrow = rows.select(F.col(row).alias("row"), F.col(leaf).alias("leaf"), F.col(size).alias("tokens"))
    found = narrow.groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.from_json("leaf", "array<string>").alias("path")).collect()
    supply = {tuple(r.path): r.tokens for r in found}
    budget = whole_budget(supply, weights, max_epochs) if share is None and supply else (share or 0) * sum(supply.values())
    given = leaf_budgets({p: t * max_epochs for p, t in supply.items()}, weights, budget) if supply else {}
    if share is None:  # rounding must not cost a leaf its whole pass
        given = {p: max(t, supply[p]) if t else t for p, t in given.items()}
    plan = []
    for r in found:
        whole, rest = divmod(given[tuple(r.path)], r.tokens) if r.tokens else (1, 0)
        plan.append({"leaf": r.leaf, "whole": int(whole), "rest": rest})
    drawn = narrow.join(small_table(docs.sparkSession, plan, "leaf:string,whole:int,rest:double"), "leaf")
    drawn = drawn.withColumn("key", F.xxhash64(F.lit(seed), "whole", "row"))
    drawn = running_totals(drawn, ["leaf"], ["key", "row"], "tokens", "before")
    # The last document counts if more than half of it fits.
    passes = F.col("whole") + ((F.col("tokens") > 0) & (F.col("before") + F.col("tokens") / 2 < F.col("rest"))).cast("int")
    drawn = drawn.select(F.col("row").alias(row), passes.alias("passes")).where("passes > 0")
    numbers = F.explode(F.sequence(F.lit(0), F.col("passes") - 1))
    return rows.join(drawn, row).select(*docs.columns, numbers.alias(epoch))
