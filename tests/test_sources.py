"""Round-trip tests for dumps, databases, catalogue files, documents and layouts."""

import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from cinetill.sources.catalogue_files import (
    join_entries_with_cast,
    parse_catalogues,
    read_catalogue,
)
from cinetill.sources.documents import write_documents
from cinetill.sources.dumps import bulk_load, write_dump
from cinetill.sources.store import open_store
from tests.support import to_multiset

MIXED_TYPES_SCHEMA = (
    "id bigint, text string, amount decimal(18,2), day date, moment timestamp_ntz"
)
LATIN_9 = bytes(range(256)).decode("iso-8859-15")


def test_dump_round_trips_latin_9_and_replaces_unencodable_characters(
    spark, frame, tmp_path
):
    texts = [
        None,
        "",
        " a ",
        "NULL",
        "\\N",
        "\\\\N",
        "\\t\t",
        "a\\",
        '"q"\r\n',
        LATIN_9,
        "¤🎬x",
    ]
    timestamp = datetime(2021, 3, 28, 2, 30, 0, 123456)
    rows = [
        (n, t, Decimal("-0.05"), date(1999, 1, 2), timestamp)
        for n, t in enumerate(texts)
    ]
    rows += [(None,) * 5] * 2
    write_dump(frame(MIXED_TYPES_SCHEMA, rows), str(tmp_path / "dump"))
    loaded = bulk_load(spark, str(tmp_path / "dump"), MIXED_TYPES_SCHEMA)
    assert to_multiset(loaded.rows) == to_multiset(
        (n, "??x" if t == "¤🎬x" else t, *rest) for n, t, *rest in rows
    )
    assert loaded.rejected.isEmpty()


def test_dump_files_are_gzipped_tab_delimited_latin_9(frame, tmp_path):
    write_dump(
        frame("id int, text string, gap int", [(1, "5€\té")]), str(tmp_path / "dump")
    )
    written = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("dump/*.gz")
    )
    assert written == b"1\t5\xa4\\t\xe9\t\\N\n"


def test_bulk_load_rejects_lossy_casts(spark, tmp_path):
    # All records except the first are intentionally invalid.
    records = [
        "1.500\t2021-01-02",
        "1.505\t2021-01-02",
        "1\t2021",
        "1\t2021-01-02 noon",
        "1\t2021-02-30",
    ]
    (tmp_path / "0.gz").write_bytes(gzip.compress("\n".join(records).encode()))
    loaded = bulk_load(spark, str(tmp_path), "price decimal(18,2), day date")
    assert to_multiset(loaded.rows) == to_multiset([("1.50", date(2021, 1, 2))])
    assert to_multiset(loaded.rejected, "reason") == to_multiset(
        zip(["bad_price", *["bad_day"] * 3])
    )


@pytest.fixture
def database(spark) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in Spark's JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


def test_read_catalogue_parses_entries_and_cast_members(spark, tmp_path):
    cast = [
        {"nombre": 'Ana "A" Ño', "personaje": None, "foto": "a.png"},
        {"nombre": "Bo"},
    ]
    entries = [
        {"id": 4, "titulo": "Tide", "categoria": ["B", "A", "B"], "actores": cast},
        {"id": 4},
    ]
    (tmp_path / "films.json").write_text(json.dumps({"peliculas": entries}, indent=2))
    imported = read_catalogue(spark, str(tmp_path))
    joined = join_entries_with_cast(imported.entries, imported.cast, "file")
    assert to_multiset(
        joined, "entry_no", "cast_no", "titulo", "categoria", "nombre", "foto"
    ) == to_multiset(
        [
            (1, 1, "Tide", ["B", "A", "B"], 'Ana "A" Ño', "a.png"),
            (1, 2, "Tide", ["B", "A", "B"], "Bo", None),
            (2, 0, None, None, None, None),
        ]
    )


def test_invalid_catalogue_files_are_fully_quarantined_with_raw_text(frame):
    # All these files are intentionally corrupted.
    bad_fields = [
        '"titulo": 7',
        '"precio": "12"',
        '"precio": ""',
        '"anno": 1.5',
        '"categoria": [true]',
    ]
    bad_fields += [
        '"categoria": "A"',
        '"actores": [{"nombre": []}]',
        '"actores": {}',
        '"actores": [1]',
    ]
    schema_violations = [
        f'{{"peliculas": [{{"id": 1}}, {{{field}}}]}}' for field in bad_fields
    ] + ["[]", "7"]
    valid = '{"peliculas": [{"id": 1}]}'
    malformed = [
        valid[:-1],
        valid + "]",
        valid + ",1",
        valid + valid,
        valid.replace('"', "'"),
        "",
    ]
    imported = parse_catalogues(
        frame("id int, text string", enumerate(schema_violations + malformed)), "id"
    )
    assert imported.entries.isEmpty()
    assert to_multiset(imported.quarantined, "text") == to_multiset(
        zip(schema_violations + malformed)
    )


def test_write_documents_overwrites_entire_collection(spark, frame, out_dir):
    schema = "year smallint, title string, related array<struct<title: string, year: smallint>>"
    write_documents(open_store(spark, out_dir), "docs", frame(schema, [(1, "old", [])]))
    documents = frame(schema, [(1998, "a\n🎬", [(None, 1990)]), (None, None, [])])
    stored = write_documents(open_store(spark, out_dir), "docs", documents)
    assert stored.dtypes == documents.dtypes and to_multiset(stored) == to_multiset(
        documents
    )
    assert all(path.endswith(".json") for path in stored.inputFiles())
