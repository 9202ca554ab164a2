"""For each bit mask, find the ids whose masks share the most bits, without pairwise comparison.

This is Yates's transform, with top-n selection in place of a sum. Each candidate id starts at its
own mask, which is rewritten bit by bit into the query masks while counting the bits set in both.
Candidates that reach the same mask gain the same score from then on, so only the top n are kept.
With ``width`` bits there are thus at most ``n * 2**width`` candidates, however many ids there are.

Each shuffle rewrites one digit (``DIGIT_BITS`` bits) of the masks. A work unit holds the candidates
that agree in all other digits, so it has at most ``n * 2**DIGIT_BITS`` rows. It emits results only
for digit values that follow its already rewritten bits in some query mask.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize, supersede

# Masks are non-negative bigints.
MAX_WIDTH = 63
DIGIT_BITS = 8

_CANDIDATE_SCHEMA = "mask bigint, id bigint, shared bigint"


def top_n_by_shared_bits(id_masks: DataFrame, width: int, n: int) -> DataFrame:
    """Return the ``n`` ids with the most ``shared`` bits per ``mask``, breaking ties by lower ``id``.

    ``id_masks`` has non-null bigint ``(mask, id)`` rows, with unique ids and at most ``n`` ids per
    mask. A mask's own ids are also candidates; ids that share no bit with it are excluded.
    """
    masks_df = materialize(id_masks)
    candidates = masks_df.withColumn("shared", F.lit(0).cast("bigint"))
    for shift in range(0, width, DIGIT_BITS):
        num_bits = min(DIGIT_BITS, width - shift)
        candidates = supersede(
            _propagate_candidates(candidates, masks_df, shift, num_bits, n), candidates
        )
    return candidates.filter("shared > 0")


def _propagate_candidates(
    candidates: DataFrame, query_masks: DataFrame, shift: int, num_bits: int, n: int
) -> DataFrame:
    """Propagate candidates that match a query mask below ``shift`` through the next ``num_bits``."""
    radix, mask = 1 << num_bits, F.col("mask")
    lower_bits = mask.bitwiseAND((1 << shift) - 1).alias("below")
    digit = F.shiftright(mask, shift).bitwiseAND(radix - 1).alias("digit")
    unit_key = mask.bitwiseAND(~((radix - 1) << shift)).alias("unit")
    next_digits = query_masks.groupBy(lower_bits).agg(
        F.collect_set(digit).alias("asked")
    )
    units = candidates.select(unit_key, digit, "id", "shared")
    queries = lookup_join(
        candidates.select(unit_key, lower_bits).distinct(), next_digits, "below"
    )

    # This closure references no library code, so executors do not need the package installed.
    def select_top_candidates(unit_candidates: pa.Table, query: pa.Table) -> pa.Table:
        unit_candidates = unit_candidates.sort_by("id")
        digits, ids, shared = (
            unit_candidates[name].to_numpy() for name in ("digit", "id", "shared")
        )
        # Encode each candidate as one sort key, best first: id rank minus one step per shared bit.
        step, sentinel = len(ids), 1 << 62
        by_digit = np.argsort(digits)
        slots = np.arange(step) - np.searchsorted(digits[by_digit], digits[by_digit])
        top_keys = np.full((radix, n), sentinel)
        top_keys[digits[by_digit], slots] = by_digit - shared[by_digit] * step
        for bit in range(num_bits):
            bit_unset, bit_set = top_keys.reshape(-1, 2, 1 << bit, n).swapaxes(0, 1)
            merged = [
                np.concatenate([bit_unset, bit_set - gain], axis=-1)
                for gain in (0, step)
            ]
            top_keys = np.sort(np.stack(merged, axis=1))[..., :n].reshape(radix, n)
        query_digits = query["asked"][0].values.to_numpy()
        row_idx, slot_idx = np.nonzero(top_keys[query_digits] < step)
        negated_shared, ranks = np.divmod(
            top_keys[query_digits[row_idx], slot_idx], step
        )
        masks = query["unit"][0].as_py() | query_digits[row_idx] << shift
        return pa.table({"mask": masks, "id": ids[ranks], "shared": -negated_shared})

    # Work units have small inputs and larger outputs, so their partitions must not be coalesced.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        df.repartition(num_partitions, "unit").groupBy("unit")
        for df in (units, queries)
    )
    return left.cogroup(right).applyInArrow(select_top_candidates, _CANDIDATE_SCHEMA)
