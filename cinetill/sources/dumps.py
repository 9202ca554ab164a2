"""Table dumps: gzip-compressed, tab-delimited text in a single-byte encoding.

Dumps use the SQL ``COPY`` text format: one record per line, ``\\N`` for null, and backslash escapes
for characters that would corrupt a record. Spark's text sources support only a few encodings, so
bytes pass through as Latin-1 and the characters that differ from it are translated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

LATIN_9 = "iso-8859-15"

# The null marker and the escape sequences. The backslash itself is escaped separately.
NULL = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\b": "\\b", "\f": "\\f", "\v": "\\v"}

# Gzip files are not splittable, so cap each file at a size that a single task handles well.
RECORDS_PER_FILE = 5_000_000

_RAW_BYTES_ENCODING = "ISO-8859-1"

# No single-byte encoding has this character, so it is a safe backslash placeholder when unescaping.
_BACKSLASH_PLACEHOLDER = "\N{FULLWIDTH REVERSE SOLIDUS}"

# Most strings are printable ASCII without backslashes and need no escaping or translation.
_SPECIAL_CHAR_PATTERN = r"[^ -\[\]-~]"

_FULL_DATE_PATTERN = r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class LoadedDump:
    """The parsed ``rows`` of a dump, and the ``rejected`` records with their file and reason."""

    rows: DataFrame
    rejected: DataFrame


def write_dump(df: DataFrame, path: str, encoding: str = LATIN_9) -> None:
    """Dump a table to a new directory, replacing each unencodable character with one "?"."""
    record = F.concat_ws(
        "\t", *(_serialize_field(field, encoding) for field in df.schema)
    )
    records = df.select(F.encode(record, _RAW_BYTES_ENCODING).cast("string"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression="gzip"
    )


def bulk_load(
    spark: SparkSession, path: str, schema: str, encoding: str = LATIN_9
) -> LoadedDump:
    """Read a dump with a declared schema, separating valid rows from malformed records."""
    fields = StructType.fromDDL(schema).fields
    record = F.decode(F.col("value").cast("binary"), _RAW_BYTES_ENCODING)
    # Exploding a one-element array keeps the optimizer from repeating the split for every field.
    records = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.explode(F.array(F.split(record, "\t"))).alias("texts"),
    )
    raw_values = [F.get("texts", index) for index in range(len(fields))]
    parsed_values = [
        _parse_field(raw, field, encoding) for raw, field in zip(raw_values, fields)
    ]

    reason = F.when(F.size("texts") != len(fields), "wrong_field_count")
    for raw, parsed, field in zip(raw_values, parsed_values, fields):
        if not isinstance(field.dataType, StringType):
            reason = reason.when((raw != NULL) & parsed.isNull(), f"bad_{field.name}")
    original_record = F.translate(
        F.array_join("texts", "\t"), *_build_latin1_translation(encoding)
    )
    return LoadedDump(
        rows=records.filter(reason.isNull()).select(
            [parsed.alias(field.name) for parsed, field in zip(parsed_values, fields)]
        ),
        rejected=records.filter(reason.isNotNull()).select(
            "file", original_record.alias("record"), reason.alias("reason")
        ),
    )


def _serialize_field(field: StructField, encoding: str) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        text = F.when(
            text.rlike(_SPECIAL_CHAR_PATTERN), _escape_text(text, encoding)
        ).otherwise(text)
    return F.coalesce(text, F.lit(NULL))


def _parse_field(text: Column, field: StructField, encoding: str) -> Column:
    if isinstance(field.dataType, StringType):
        value = F.when(
            text.rlike(_SPECIAL_CHAR_PATTERN), _unescape_text(text, encoding)
        ).otherwise(text)
        return F.when(text != NULL, value)
    # A cast alone would silently round extra decimal places, and pad or truncate malformed dates.
    if isinstance(field.dataType, DecimalType):
        text = F.when(
            ~text.rlike(rf"\.[0-9]{{{field.dataType.scale}}}0*[1-9]|[eE]"), text
        )
    elif isinstance(field.dataType, DateType):
        text = F.when(text.rlike(_FULL_DATE_PATTERN), text)
    return text.try_cast(field.dataType)


def _escape_text(text: Column, encoding: str) -> Column:
    latin1_chars, decoded_chars = _build_latin1_translation(encoding)
    unencodable_pattern = rf"[^\x00-\xff{_to_regex_escapes(decoded_chars)}]" + "".join(
        f"|{_to_regex_escapes(char)}"
        for char in latin1_chars
        if char not in decoded_chars
    )
    text = F.translate(
        F.regexp_replace(text, unencodable_pattern, "?"), decoded_chars, latin1_chars
    )
    for char, escape in {"\\": "\\\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def _unescape_text(text: Column, encoding: str) -> Column:
    for char, escape in {_BACKSLASH_PLACEHOLDER: "\\\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(escape), F.lit(char))
    latin1_chars, decoded_chars = _build_latin1_translation(encoding)
    return F.translate(
        text, latin1_chars + _BACKSLASH_PLACEHOLDER, decoded_chars + "\\"
    )


def _to_regex_escapes(chars: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in chars)


def _build_latin1_translation(encoding: str) -> tuple[str, str]:
    """Return the Latin-1 and ``encoding`` characters for the bytes that they decode differently."""
    charset = bytes(range(256)).decode(encoding)
    translation = {
        chr(byte): char for byte, char in enumerate(charset) if chr(byte) != char
    }
    return "".join(translation), "".join(translation.values())
