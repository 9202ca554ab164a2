"""Pairwise divergence between same-language sources, and each source's most distinctive terms.

An outlier source is often mislabelled, machine-generated or dominated by one template; two very
similar sources may be mirrors. Divergence is the triangular discrimination between smoothed term
distributions. It is computed in integer arithmetic, so results are reproducible on any cluster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.llm import corpus
from cinetill.llm.term_counts import GROUP_KEY, count_terms, group_columns
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize, temporary_results
from cinetill.plans.ranking import top_k

# Term shares are in parts per billion, with additive smoothing applied to every term count.
SHARE_SCALE = 10**9
SMOOTHING = 2

# Approximate (sources per block, terms per shard) that one task compares at a time.
TILE_SHAPE = (32, 4096)

_TILE_KEY = ["lang", "shard", "low_block", "high_block"]
_TILE_SUMS_SCHEMA = "lang string, a string, b string, f long"


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    tile: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Compare each language's sources over terms in at least ``min_documents`` of its documents.

    Given V such terms with N total occurrences, a term with count ``uses`` has the share
    ``1 + SHARE_SCALE * (uses + 2) // (N + 2V)``. The divergence between two shares is
    ``(p - q)² // (p + q)``. See ``count_terms`` for the definition of a term.

    Returns ``lang, source, part, item, value, rank``. Rows with part "pair" list every other source
    in the language, with the summed divergence as the value. Rows with part "term" list the
    ``top_terms`` terms that occur in the source and are overrepresented relative to its language.
    Rows are ranked by descending value, with ties broken by item in byte order. ``tile`` does not
    affect the result.

    A null text, language or source is treated as empty, and duplicate rows are counted separately.
    A source without terms is still compared; in a language without terms, all pairs have value 0.
    Extra columns are ignored, and empty input returns no rows.
    """
    with temporary_results(documents.sparkSession) as persist_result:
        counts = corpus.store(count_terms(documents))
        vocabulary = corpus.store(
            counts.groupBy("lang", "term")
            .agg(
                F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")
            )
            .filter(F.col("documents") >= min_documents)
            .drop("documents")
        )
        vocab_counts = corpus.store(
            lookup_join(counts.drop("documents"), vocabulary, ["lang", "term"])
        )
        sources = materialize(_source_totals(documents, vocab_counts, vocabulary))
        shares = lookup_join(vocab_counts, sources, GROUP_KEY).withColumn(
            "p", _scaled_share(F.col("uses"), "total")
        )
        pairs = _pairwise_divergence(shares, sources, *tile)
        terms = _rank_top_terms(shares, top_terms)
        return persist_result(
            pairs.unionByName(terms).select(*GROUP_KEY, "part", "item", "value", "rank")
        )


def _source_totals(
    documents: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each source's ``total`` term occurrences, joined with per-language totals."""
    zero_counts = documents.select(*group_columns(), F.lit(0).alias("uses"))
    totals = zero_counts.union(vocab_counts.select(*GROUP_KEY, "uses")).groupBy(
        *GROUP_KEY
    )
    totals = totals.agg(F.sum("uses").alias("total"))
    lang_totals = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return lookup_join(
        totals,
        lang_totals.join(vocab_sizes, "lang", "left").fillna({"n_terms": 0}),
        "lang",
    )


def _scaled_share(term_count: Column, total_col: str) -> Column:
    """Compute a smoothed, scaled share, using decimals to avoid 64-bit overflow on common terms."""
    scaled = (term_count + SMOOTHING).cast("decimal(20,0)") * SHARE_SCALE
    smoothed_total = F.greatest(
        F.col(total_col) + SMOOTHING * F.col("n_terms"), F.lit(1)
    )
    return 1 + F.call_function("div", scaled, smoothed_total)


def _rank_top_terms(shares: DataFrame, k: int) -> DataFrame:
    overrepresented = shares.withColumn(
        "q", _scaled_share(F.col("lang_uses"), "lang_total")
    ).filter("p > q")
    scored = overrepresented.selectExpr(
        *GROUP_KEY, "term as item", "(p - q) * (p - q) div (p + q) as value"
    )
    ranked = top_k(scored, GROUP_KEY, [F.desc("value"), "item"], k, "rank")
    return ranked.withColumn("part", F.lit("term"))


def _pairwise_divergence(
    shares: DataFrame, sources: DataFrame, block_size: int, shard_size: int
) -> DataFrame:
    """Compute the divergence of all source pairs, tiled like a block matrix multiplication.

    Each tile covers two source blocks and one term shard, and yields one partial sum per pair. This
    avoids a self-join on common terms and keeps a whole language from landing in a single task.
    """
    n_blocks = F.ceil(F.col("n_sources") / block_size)
    n_shards = F.floor(F.col("n_terms") / shard_size) + 1

    def group_by_tile(df: DataFrame, shard: Column, *columns: str):
        block = F.pmod(F.xxhash64("source"), n_blocks)
        replicated = df.withColumn("shard", shard).withColumn(
            "met", _explode_range(n_blocks)
        )
        block_pair = {
            "low_block": F.least(block, "met"),
            "high_block": F.greatest(block, "met"),
        }
        tiles = replicated.withColumns(block_pair | {"block": block})
        return tiles.select(*_TILE_KEY, "source", *columns).groupBy(_TILE_KEY)

    grouped_shares = group_by_tile(
        shares, F.pmod(F.xxhash64("term"), n_shards), "term", "p"
    )
    sources = sources.withColumn("unused", _scaled_share(F.lit(0), "total"))
    grouped_sources = group_by_tile(
        sources, _explode_range(n_shards), "block", "unused", "n_terms"
    )
    partial_sums = grouped_shares.cogroup(grouped_sources).applyInArrow(
        _tile_sums, _TILE_SUMS_SCHEMA
    )
    symmetric_pairs = (
        "inline(array(struct(a as source, b as item), struct(b as source, a as item)))"
    )
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"), "item")
    return (
        partial_sums.groupBy("lang", "a", "b")
        .agg(F.sum("f").alias("value"))
        .selectExpr("lang", symmetric_pairs, "value", "'pair' as part")
        .withColumn("rank", F.row_number().over(rank_window))
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _tile_sums(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Sum the divergence over a tile's terms for each of its source pairs ``a < b``.

    The matrix has an extra column representing a term absent from all of these sources. The first
    shard weights it by the vocabulary size, and every shard subtracts its own number of terms.
    """
    sources = sources.sort_by("source")
    tile = sources.slice(0, 1).to_pylist()[0]
    blocks = sources["block"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    n_tile_terms = len(terms.dictionary)
    shares = np.repeat(sources["unused"].to_numpy()[:, None], n_tile_terms + 1, axis=1)
    row_indices = pc.index_in(cells["source"], sources["source"].combine_chunks())
    shares[row_indices.to_numpy(), terms.indices.to_numpy()] = cells["p"].to_numpy()
    absent_weight = (tile["n_terms"] if tile["shard"] == 0 else 0) - n_tile_terms

    a, b = np.triu_indices(len(sources), 1)
    in_tile = (blocks[a] != blocks[b]) | (tile["low_block"] == tile["high_block"])
    a = a[in_tile]
    b = b[in_tile]
    sums = np.zeros(in_tile.sum(), np.int64)
    for source in np.unique(a):
        p, q = shares[source], shares[b[a == source]]
        divergences = (p - q) ** 2 // (p + q)
        sums[a == source] = (
            divergences[:, :-1].sum(axis=1) + absent_weight * divergences[:, -1]
        )
    names = sources["source"]
    return pa.table(
        {
            "lang": sources["lang"].take(a),
            "a": names.take(a),
            "b": names.take(b),
            "f": sums,
        }
    )
