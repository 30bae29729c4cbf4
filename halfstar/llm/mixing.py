"""Mix a corpus to target weights by allocating a token budget across a domain, language and source hierarchy.

A node's budget is split among its children by weight. A child that cannot fill its allocation is capped at its
capacity, and the shortfall is redistributed to its siblings. It reaches the parent's siblings only once all the
children are exhausted. Each leaf then samples documents in seeded, shuffled epochs until its budget is reached.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from halfstar.llm.arrays import BATCH_BYTES, text_slices
from halfstar.llm.tables import wrap_in_struct, row_keys, text_or_empty
from halfstar.llm.tokens import Encoder
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import arrow_batches_of
from halfstar.sources.scratch import spill

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domains`` maps sources to domains. ``weights`` maps each of the ``LEVELS`` to weights by name, relative to
    siblings; missing or null names default to 1, and a weight of 0 excludes the name. The budget is ``tokens``
    if set, otherwise ``corpus_share`` of the corpus's tokens. Each leaf is limited to ``max_epochs`` epochs.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 1

    def __post_init__(self):
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(f"weights are given by {LEVELS}, not by {sorted(unknown)}")
        weights = chain.from_iterable(
            by_name.values() for by_name in self.weights.values()
        )
        if min(self.tokens or 0, self.corpus_share, self.max_epochs, *weights) < 0:
            raise ValueError("budgets, epochs and weights cannot be negative")


def _lookup_or_default(key_col: str, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(lookup_map, col(key_col)), lit(default))


def _allocate_to_children(
    children: DataFrame, parent_cols: tuple[str, ...], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's integer token allocation, capped at its ``capacity``."""
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")
    sibling_window = Window.partitionBy(*parent_cols)
    # Children reach capacity in this order as the budget grows.
    ordered_window = sibling_window.orderBy(capacity / weight, level)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_weight = F.sum(weight).over(sibling_window) - F.sum(weight).over(
        running_window
    )
    saturation_budget = (
        F.sum(capacity).over(running_window) + capacity / weight * remaining_weight
    )
    flagged = children.withColumn("full", saturation_budget <= budget)

    remaining_budget = budget - F.sum(when(col("full"), capacity).otherwise(0)).over(
        sibling_window
    )
    unsaturated_weight = F.sum(when(col("full"), 0.0).otherwise(weight)).over(
        running_window
    )
    totals = flagged.withColumns({"rest": remaining_budget, "open": unsaturated_weight})
    cumulative = F.round(
        col("rest") * try_divide("open", F.max("open").over(sibling_window))
    ).cast("bigint")
    share = col("dealt") - lag("dealt", default=0).over(ordered_window)
    allocation = when(col("full"), capacity).otherwise(least(share, capacity))
    return totals.withColumn("dealt", cumulative).select(
        *parent_cols, level, "n_docs", "leaf_tokens", allocation.alias("budget")
    )


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> Measured:
    """Add a token ``budget`` to each ``domain, lang, source, n_docs, leaf_tokens`` row with positive capacity."""
    weights = {
        level: _lookup_or_default(level, config.weights.get(level, {}), 1.0)
        for level in LEVELS
    }
    capacity = when(
        least(*weights.values()) > 0, floor(col("leaf_tokens") * config.max_epochs)
    )
    tree = checkpoint_and_measure(
        leaves.withColumn("capacity", capacity), n_tokens=F.sum("leaf_tokens")
    )
    total_budget = (
        round(config.corpus_share * (tree.totals["n_tokens"] or 0))
        if config.tokens is None
        else config.tokens
    )

    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_cols = LEVELS[:depth]
        sums = (
            F.sum(name).alias(name) for name in ("capacity", "n_docs", "leaf_tokens")
        )
        nodes = (
            tree.rows.where("capacity > 0")
            .groupBy(*parent_cols, level)
            .agg(*sums)
            .withColumn("weight", weights[level])
        )
        if parent_cols:
            with_parent_budget = attach(
                nodes,
                budgets.select(*parent_cols, "budget"),
                parent_cols,
                match_nulls=True,
            )
        else:
            with_parent_budget = nodes.withColumn("budget", lit(total_budget))
        budgets = checkpoint_and_measure(
            _allocate_to_children(with_parent_budget, parent_cols, level)
        )
    return budgets


def _epoch_sort_key(
    config: MixtureConfig, epoch_expr: str = "budget div leaf_tokens"
) -> Column:
    """Return a document's seeded sort key for an epoch, by default its leaf's final, partial epoch."""
    return xxhash64(
        lit(config.seed), expr(f"bigint({epoch_expr})"), "id_key", "text_key"
    )


def _find_budget_cutoff(df: DataFrame, key: str) -> DataFrame:
    """Return, per leaf, the ``key`` at which the running token total reaches ``left``, and the budget remaining for it."""
    totals = df.groupBy(*LEVELS, "left", key).agg(F.sum("n_tokens").alias("n_tokens"))
    prior_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*LEVELS).orderBy(key)
    ) - col("n_tokens")
    return (
        totals.withColumn("left", col("left") - prior_tokens)
        .where("left BETWEEN 1 AND n_tokens")
        .drop("n_tokens")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture. ``leaves`` holds each leaf's ``budget`` and the cutoff for its final epoch."""

    recipe: MixtureConfig
    sizes: DataFrame
    leaves: Measured

    def _with_epochs(self, df: DataFrame) -> DataFrame:
        hot_keys = HotKeys(self.leaves.rows, *LEVELS, counted_by="n_docs")
        joined = attach(df, self.leaves, hot_keys, match_nulls=True).withColumn(
            "draw", _epoch_sort_key(self.recipe)
        )
        n_epochs = expr("int(budget div leaf_tokens) + if(draw <= last_draw, 1, 0)")
        return joined.where(n_epochs > 0).withColumn(
            "epoch", explode(sequence(lit(0), n_epochs - 1))
        )

    def readings(self) -> DataFrame:
        """Return ``doc_id, domain, lang, source, epoch, n_tokens, n_taken, position`` per sampled document and epoch.

        Each leaf is read in ascending epoch and position order. ``n_taken`` is less than ``n_tokens`` only for the
        last document, which is truncated to fit the leaf's budget.
        """
        n_taken = "if(epoch = budget div leaf_tokens AND draw = last_draw, least(left, n_tokens), n_tokens) AS n_taken"
        sampled = self._with_epochs(self.sizes).withColumn(
            "position", _epoch_sort_key(self.recipe, "epoch")
        )
        return sampled.selectExpr(
            "doc_id", *LEVELS, "epoch", "n_tokens", n_taken, "position"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of the planned corpus, untruncated and with all columns, once per epoch sampled."""
        return self._with_epochs(
            wrap_in_struct(docs, *_leaf_and_keys(self.recipe))
        ).select("row.*")


def _leaf_and_keys(config: MixtureConfig) -> list[Column | str]:
    return [
        _lookup_or_default("source", config.domains, config.default_domain).alias(
            "domain"
        ),
        "lang",
        "source",
        *row_keys(),
    ]


def plan_mixture(docs: DataFrame, encoder: Encoder, config: MixtureConfig) -> Mixture:
    """Count each document's tokens, including one end-of-document token, and plan what to sample from each leaf.

    To avoid sorting a whole leaf, token counts are aggregated into about sqrt(n_docs) ranges of the seeded
    sort key, and only the range containing the budget cutoff is sorted.

    Null or empty text counts as one token, and long text is not truncated. A null language or source forms
    its own group. The sort key hashes both id and text, so null ids are included and duplicate rows are sampled
    together, which may exceed a budget by their token count. A budget larger than the corpus is capped by
    ``max_epochs``. Other columns are ignored, and empty input produces an empty mixture.
    """

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.diff(encoder.encode(batch["text"], 0)[1]) for batch in slices]
            )
        )

    with arrow_batches_of(docs.sparkSession, BATCH_BYTES):
        doc_sizes = spill(
            docs.select(
                "doc_id",
                *_leaf_and_keys(config),
                count_tokens(text_or_empty()).alias("n_tokens"),
            )
        )
    leaf_totals = doc_sizes.groupBy(*LEVELS).agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("leaf_tokens")
    )
    budgets = allocate_budgets(leaf_totals, config)

    hot_keys = HotKeys(budgets.rows, *LEVELS, counted_by="n_docs")
    with_sort_key = attach(doc_sizes, budgets, hot_keys, match_nulls=True).withColumn(
        "last_draw", _epoch_sort_key(config)
    )
    bucketed = with_sort_key.withColumn(
        "range", expr("shiftright(last_draw, 63 - int(log2(n_docs) / 2))")
    )
    cutoff_ranges = checkpoint_and_measure(
        _find_budget_cutoff(
            bucketed.withColumn("left", expr("budget % leaf_tokens")), "range"
        )
    )
    with_cutoff_range = attach(
        bucketed,
        cutoff_ranges.renamed(*LEVELS, "left", "last_range"),
        hot_keys,
        match_nulls=True,
    )
    cutoffs = checkpoint_and_measure(
        _find_budget_cutoff(with_cutoff_range.where("range = last_range"), "last_draw")
    )
    return Mixture(
        config,
        doc_sizes,
        checkpoint_and_measure(
            attach(budgets.rows, cutoffs, LEVELS, "left", match_nulls=True)
        ),
    )
