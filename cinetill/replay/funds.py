"""Compact a customer's top-ups and promotions to reduce the steps a till has to process.

Only checkouts read a balance or cart total. Between two checkouts, top-ups can therefore be summed,
and each promotion replaces the previous one, since discounts never compound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join, union_all
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow

_FOLDED = ("top_up", "promo")
_BOUNDS = ("signup", "checkout")
_SEGMENT_KEY = ["customerid", "kind", "since"]
_SEGMENT_COLUMNS = [*_SEGMENT_KEY, "turn", "amount", "promo"]


def compact_account_steps(
    steps: DataFrame, hot_keys: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Compact to one top-up and one promotion between a customer's sign-ups and checkouts.

    Returns the compacted steps, and a mapping from each removed ``turn`` to its ``part_of`` turn.
    """
    is_compactable = F.col("kind").isin(*_FOLDED)
    turn = F.col("turn")
    window = BlockWindow(["customerid"], ["turn"], hot_keys)
    account_steps = window.cut(steps.filter(F.col("kind").isin(*_FOLDED, *_BOUNDS)))
    segmented = window.preceding(
        account_steps, maxima={"since": F.when(~is_compactable, turn)}
    )
    segmented = materialize(
        segmented.filter(is_compactable).fillna({"since": 0}).select(_SEGMENT_COLUMNS)
    )
    compacted = segmented.groupBy(_SEGMENT_KEY).agg(
        F.max(turn).alias("turn"),
        F.sum(F.greatest("amount", F.lit(0))).alias("amount"),
        F.max_by("promo", turn).alias("promo"),
    )
    mapped_steps = lookup_join(
        segmented, compacted.select(*_SEGMENT_KEY, turn.alias("part_of")), _SEGMENT_KEY
    )
    turn_mapping = mapped_steps.filter("turn < part_of").select("turn", "part_of")
    return (
        union_all(
            [steps.filter(~is_compactable), compacted.drop("since")], fill_missing=True
        ),
        turn_mapping,
    )


def with_compacted_outcomes(outcomes: DataFrame, turn_mapping: DataFrame) -> DataFrame:
    """Append each step removed by compaction, with the outcome of the step it was merged into."""
    inherited = lookup_join(
        turn_mapping, outcomes.withColumnRenamed("turn", "part_of"), "part_of"
    )
    return outcomes.union(inherited.select(outcomes.columns))
