"""Per-step removal counts and overall attribution for every ordering of a filter chain.

The first filter in a chain is credited with documents that later filters would also have removed.
To correct for this, one aggregation counts the documents removed by every *coalition* (subset) of
filters. A step's removals are the difference between two coalitions, and a filter's overall
contribution is its Shapley value. No ordering is actually executed, so the texts are scanned once.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import corpus
from cinetill.llm.shapley import shapley_coefficients
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize

# Maps each reported loss metric to the label a removed document must have to count towards it.
LOSS_LABELS = {"good_lost": "quality", "toxic_lost": "toxic"}

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: int, alone: int, before: int>>"


def audit_standard_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters of ``evaluate_standard_filters`` per source, with ``LOSS_LABELS``."""
    return audit_filters(
        evaluate_standard_filters(documents, labels), "ABCDE", list(LOSS_LABELS)
    )


def evaluate_standard_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag which of five common filters each row fails, and which ``LOSS_LABELS`` apply to it.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: over 2% of the
    characters are A-Z. D: contains one of ``#$%&*|``. E: a smaller ``doc_id`` has the same text,
    compared by SHA-256 digest. ``part`` is the row's source.

    A null text or source is treated as empty, and texts may be of any length. Null ids sort last,
    and rows with the same id are not duplicates of each other. A label applies if it is 1 in any
    label row for the id. Extra columns are ignored, and empty input returns no rows.
    """
    text, words = F.col("text"), F.col("words")
    whitespace_pattern = f"[{corpus.WHITESPACE_CHARS}]"
    outcomes = materialize(
        documents.select(corpus.doc_id(), "source", corpus.text().alias("text"))
        .withColumn("words", F.array_remove(F.split(text, whitespace_pattern), ""))
        .select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            (F.size(words) < 200).alias("A"),
            (2 * F.size(F.array_distinct(words)).cast("long") < F.size(words)).alias(
                "B"
            ),
            (
                50 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > F.length(text)
            ).alias("C"),
            text.rlike("[#$%&*|]").alias("D"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    duplicate_groups = (
        outcomes.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    loss_flags = labels.groupBy(corpus.doc_id()).agg(
        *(
            F.bool_or(F.col(label).cast("int") == 1).alias(loss)
            for loss, label in LOSS_LABELS.items()
        )
    )
    is_duplicate = F.expr("first_id is not null and not doc_id <=> first_id")
    outcomes = lookup_join(outcomes, duplicate_groups, "digest", "left").withColumn(
        "E", is_duplicate
    )
    return lookup_join(outcomes, loss_flags, "doc_id", "left").select(
        "doc_id", "part", *"ABCDE", *LOSS_LABELS
    )


def audit_filters(
    outcomes: DataFrame, filters: Sequence[str], losses: Sequence[str] = ()
) -> DataFrame:
    """Compute removal statistics for every ordering of ``filters``, grouped by ``part``.

    ``filters`` and ``losses`` name boolean columns, with null treated as false. Returns one row per
    ``part``, ``filter_order`` (the concatenated names) and ``step``, including zero counts:

    * ``kept`` and ``removed``: documents remaining after the step, and removed by it;
    * ``redundant``: documents that fail the step's filter but were removed earlier;
    * ``unique_fails``: documents that fail only the step's filter;
    * one column per loss: documents removed by the step that count towards that loss;
    * ``shapley``: the filter's removals summed over all orderings.
    """
    removals = F.col("removals")
    prior_mask = F.col("before")

    def marginal_count(counts: Column, coalition: Column) -> Column:
        return counts[coalition + F.col("alone")] - counts[coalition]

    others_mask = (1 << len(filters)) - 1 - F.col("alone")
    return (
        count_coalition_removals(
            outcomes, filters, {"removals": F.lit(True)} | _flag_columns(losses)
        )
        .withColumn("shapley", _shapley_sums(removals, len(filters)))
        .select(
            "*",
            F.inline(
                F.from_json(
                    F.lit(json.dumps(_permutation_steps(filters))), _STEPS_SCHEMA
                )
            ),
        )
        .select(
            *("part", "filter_order", "step"),
            (F.col("documents") - removals[prior_mask + F.col("alone")]).alias("kept"),
            marginal_count(removals, prior_mask).alias("removed"),
            (removals[F.col("alone")] - marginal_count(removals, prior_mask)).alias(
                "redundant"
            ),
            marginal_count(removals, others_mask).alias("unique_fails"),
            *(marginal_count(F.col(loss), prior_mask).alias(loss) for loss in losses),
            F.col("shapley")[F.col("filter")].alias("shapley"),
        )
    )


def count_coalition_removals(
    outcomes: DataFrame, filters: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count ``documents`` per ``part`` and, for each condition, the matches each coalition removes.

    Removal counts are arrays indexed by coalition bitmask, where bit ``i`` stands for filter ``i``.
    Rows are pre-aggregated by the set of filters they fail, so a part of any size is reduced to at
    most one row per coalition before the shuffle.
    """
    failure_bits = (
        F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    counts_by_mask = outcomes.groupBy("part", sum(failure_bits).alias("fails")).agg(
        F.count("*").alias("documents"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    counts_by_part = counts_by_mask.groupBy("part").agg(
        F.sum("documents").alias("documents"),
        F.collect_list(F.struct("fails", *conditions)).alias("cells"),
    )

    def count_by_coalition(name: str) -> Column:
        def count_removed(coalition: Column) -> Column:
            removed_cells = F.filter(
                "cells", lambda cell: cell["fails"].bitwiseAND(coalition) != 0
            )
            return _array_sum(removed_cells[name])

        return F.transform(
            F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)), count_removed
        )

    return counts_by_part.select(
        "part",
        "documents",
        *(count_by_coalition(name).alias(name) for name in conditions),
    )


def _flag_columns(names: Sequence[str]) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _permutation_steps(filters: Sequence[str]) -> list[dict]:
    """List each ordering's steps, with current (``alone``) and prior (``before``) filter bitmasks."""
    return [
        {
            "filter_order": "".join(filters[filter_index] for filter_index in order),
            "step": position + 1,
            "filter": filter_index,
            "alone": 1 << filter_index,
            "before": sum(1 << prior_index for prior_index in order[:position]),
        }
        for order in permutations(range(len(filters)))
        for position, filter_index in enumerate(order)
    ]


def _shapley_sums(removals: Column, num_filters: int) -> Column:
    """Return each filter's Shapley value, scaled by the number of orderings to be an integer."""
    num_orderings = factorial(num_filters)
    scaled_weights = (
        [int(weight * num_orderings) for weight in row]
        for row in shapley_coefficients(num_filters)
    )
    return F.array(
        *(
            _array_sum(F.zip_with(removals, F.lit(row), lambda a, b: a * b))
            for row in scaled_weights
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
