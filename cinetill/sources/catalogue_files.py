"""Read supplier catalogue files, each a multi-line JSON object with nested entries and casts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize

# Schema of a file's "peliculas" array. Type-checked string fields are first parsed as variants,
# because Spark would silently coerce a number or an object to a string.
ENTRIES_TYPE = """array<struct<
    {id}: bigint, titulo: {text}, director: {text}, precio: bigint, anno: int,
    categoria: array<{text}>,
    poster: string, duracion: string, descripcion_resumen: string, descripcion_extra: string,
    actores: array<struct<nombre: {text}, personaje: {text}, foto: string>>
>>"""

_CORRUPT_RECORD_COLUMN = "_misfit_text"
_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class ImportedCatalogue:
    """The ``entries`` and ``cast`` members of valid files, and the ``quarantined`` files."""

    entries: DataFrame
    cast: DataFrame
    quarantined: DataFrame


def read_catalogue(spark: SparkSession, path: str) -> ImportedCatalogue:
    """Read a directory of catalogue files, recording each row's source path in ``file``."""
    raw_files = spark.read.text(path, wholetext=True)
    files = raw_files.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")
    )
    return parse_catalogues(files, "file")


def parse_catalogues(files: DataFrame, file_id_col: str) -> ImportedCatalogue:
    """Parse each file's ``text``, quarantining the whole file on invalid JSON or a type mismatch."""
    text = F.col("text")
    schema = f"peliculas {ENTRIES_TYPE.format(id='id', text='variant')}, {_CORRUPT_RECORD_COLUMN} string"
    typed_entries = F.col("document.peliculas").cast(
        ENTRIES_TYPE.format(id="entry_id", text="string")
    )
    reason = (
        F.when(~_is_single_json_value(text), "not_json")
        .when(
            F.col("document").isNull()
            | F.col("document")[_CORRUPT_RECORD_COLUMN].isNotNull(),
            "wrong_shape",
        )
        .when(F.exists("document.peliculas", _has_mistyped_text), "wrong_shape")
    )
    is_valid = F.col("reason").isNull()
    parsed = materialize(
        files.withColumn("document", F.from_json(text, schema, _PARSE_OPTIONS))
        .withColumn("reason", reason)
        .select(
            file_id_col,
            "reason",
            F.when(~is_valid, text).alias("text"),
            F.when(is_valid, typed_entries).alias("entries"),
        )
    )
    entries = _explode_with_position(parsed, "entries", "entry_no", file_id_col)
    return ImportedCatalogue(
        entries=entries.drop("actores"),
        cast=_explode_with_position(
            entries, "actores", "cast_no", file_id_col, "entry_no"
        ),
        quarantined=parsed.filter(~is_valid).select(file_id_col, "reason", "text"),
    )


def join_entries_with_cast(
    entries: DataFrame, cast: DataFrame, file_id_col: str
) -> DataFrame:
    """Return one row per cast member, plus one with ``cast_no`` 0 for each entry with no cast."""
    join_keys = [file_id_col, "entry_no"]
    entries_without_cast = entries.join(
        cast.filter("cast_no = 1"), join_keys, "left_anti"
    )
    joined = lookup_join(cast, entries, join_keys).unionByName(
        entries_without_cast, allowMissingColumns=True
    )
    return joined.fillna({"cast_no": 0})


def _is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value.

    Spark's parsers ignore content after a complete value, so wrap the text in an array to detect it.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return wrapped_array_length("]").eqNullSafe(1) & wrapped_array_length(
        ",0]"
    ).eqNullSafe(2)


def _has_mistyped_text(entry: Column) -> Column:
    def is_mistyped(value: Column) -> Column:
        return ~F.schema_of_variant(value).isin("STRING", "VOID")

    return (
        is_mistyped(entry["titulo"])
        | is_mistyped(entry["director"])
        | F.exists(entry["categoria"], is_mistyped)
        | F.exists(
            entry["actores"],
            lambda actor: is_mistyped(actor["nombre"])
            | is_mistyped(actor["personaje"]),
        )
    )


def _explode_with_position(
    df: DataFrame, array_col: str, position_col: str, *keys: str
) -> DataFrame:
    """Explode an array of structs into rows with a 1-based position column."""
    exploded = df.select(*keys, F.posexplode(array_col).alias("index", "element"))
    return exploded.select(*keys, (F.col("index") + 1).alias(position_col), "element.*")
