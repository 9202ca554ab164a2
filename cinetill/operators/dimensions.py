"""Normalization of genres, languages and countries into dimension and bridge tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join, semi_join, union_all, anti_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow
from cinetill.schemas import ATTRIBUTE_TABLES
from cinetill.sources.store import Tables


def build_dimension(attributes: DataFrame) -> DataFrame:
    """Assign 1-based surrogate keys to the distinct values of each kind, ordered by value."""
    supported_attributes = attributes.filter(F.col("kind").isin(*ATTRIBUTE_TABLES))
    values = supported_attributes.select("kind", "attr_value").distinct()
    return BlockWindow(["kind"], ["attr_value"]).running_total(
        values, F.lit(1), "value_id"
    )


def build_bridge(attributes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build one bridge row per movie and value id, keeping the minimum note for languages."""
    note = F.when(F.col("kind") == "language", F.col("extrainformation"))
    links = attributes.groupBy("kind", "movieid", "attr_value").agg(
        F.min(note).alias("extra_information")
    )
    return lookup_join(links, dimension, ["kind", "attr_value"]).drop("attr_value")


def normalize_attributes(attributes: DataFrame) -> dict[str, DataFrame]:
    """Split the attributes into the three dimensions and three bridges of ``ATTRIBUTE_TABLES``."""
    dimension = materialize(build_dimension(attributes))
    bridge = build_bridge(attributes, dimension)
    tables = {}
    for kind, (dimension_name, bridge_name) in ATTRIBUTE_TABLES.items():
        matches_kind = F.col("kind") == kind
        value_id = F.col("value_id").alias(f"{kind}id")
        note_columns = ["extra_information"] if kind == "language" else []
        tables[dimension_name] = dimension.filter(matches_kind).select(
            value_id, F.col("attr_value").alias(kind)
        )
        tables[bridge_name] = bridge.filter(matches_kind).select(
            "movieid", value_id, *note_columns
        )
    return tables


def is_normalized(tables: Tables) -> bool:
    """Return whether all dimension and bridge tables exist, with or without the raw attributes."""
    return all(name in tables for pair in ATTRIBUTE_TABLES.values() for name in pair)


def build_deletion_targets(
    tables: Tables, values_by_kind: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Build delete predicates for the given values on whichever raw and dimension tables exist."""
    targets, raw_condition = {}, F.lit(False)
    for kind, values in values_by_kind.items():
        targets[ATTRIBUTE_TABLES[kind][0]] = F.col(kind).isin(list(values))
        raw_condition |= (F.col("kind") == kind) & F.col("attr_value").isin(
            list(values)
        )
    targets["movie_attributes"] = raw_condition
    return {name: condition for name, condition in targets.items() if name in tables}


def build_pruning_report(before: Tables, after: Tables) -> DataFrame:
    """Report how a deletion affected each dimension value and its bridge rows.

    ``orphan_links`` counts remaining bridge rows that reference missing movies.
    ``stripped_movies`` counts remaining movies that had the value and now have none of its kind.
    """

    def build_kind_report(kind: str) -> DataFrame:
        (dimension_name, bridge_name), id_column = ATTRIBUTE_TABLES[kind], f"{kind}id"
        unlinked_movies = anti_join(
            after["movies"].select("movieid"), after[bridge_name], "movieid"
        )
        metric_dfs = {
            "kept": after[dimension_name],
            "links_before": before[bridge_name],
            "links_after": after[bridge_name],
            "orphan_links": anti_join(after[bridge_name], after["movies"], "movieid"),
            "stripped_movies": semi_join(
                before[bridge_name], unlinked_movies, "movieid"
            ),
        }
        tagged = union_all(
            df.select(id_column, F.lit(metric).alias("what"))
            for metric, df in metric_dfs.items()
        )
        counts = tagged.groupBy(id_column).agg(
            *(F.count_if(tagged.what == metric).alias(metric) for metric in metric_dfs)
        )
        report = (
            before[dimension_name]
            .join(counts, id_column, "left")
            .fillna(0, list(metric_dfs))
        )
        return report.select(
            F.lit(kind).alias("kind"), F.col(kind).alias("attr_value"), *metric_dfs
        )

    return union_all(map(build_kind_report, ATTRIBUTE_TABLES)).withColumn(
        "kept", F.col("kept") > 0
    )


def movie_attributes(tables: Tables) -> DataFrame:
    """Read movie attributes from the raw table, falling back to the dimensions and bridges."""
    return (
        tables["movie_attributes"]
        if "movie_attributes" in tables
        else resolve_bridges(tables)
    )


def read_catalogue_tables(
    tables: Tables,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read the movies, attributes, credits and people tables."""
    return (
        tables["movies"],
        movie_attributes(tables),
        tables["credits"],
        tables["people"],
    )


def resolve_bridges(tables: Tables) -> DataFrame:
    """Resolve and union all three bridges; filtering on one ``kind`` prunes the other two scans."""
    return union_all(
        resolve_bridge(kind, tables[dimension_name], tables[bridge_name])
        for kind, (dimension_name, bridge_name) in ATTRIBUTE_TABLES.items()
    )


def resolve_bridge(kind: str, dimension: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join a bridge table to its dimension to recover each movie's attribute values."""
    note = (
        F.col("extra_information") if kind == "language" else F.lit(None).cast("string")
    )
    return lookup_join(bridge, dimension, f"{kind}id").select(
        F.lit(kind).alias("kind"),
        "movieid",
        F.col(kind).alias("attr_value"),
        F.col(f"{kind}id").alias("value_id"),
        note.alias("extra_information"),
    )
