"""Extract six fields from XML book catalogs with varying tag names, and export them as CSV, JSON and XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.columns import select_rename
from tablewright.operators.documents import get_accepted_records, get_rejected_files
from tablewright.operators.xml_records import XmlField, extract_xml_fields
from tablewright.sources.csv_files import write_csv
from tablewright.sources.formats import MultiFormatExporter
from tablewright.sources.tables import read_table
from tablewright.workspace import make_scratch_path, stash, run_concurrently

# Accepted English and Spanish tag names for each field. The first is used in the XML output.
FIELDS = {
    "book_id": XmlField(("id", "Id"), attribute="id"),
    "title": XmlField(("title", "titulo", "título")),
    "author": XmlField(("author", "autor")),
    "genre": XmlField(("genre", "genero", "género")),
    "price": XmlField(("price", "precio")),
    "publish_date": XmlField(
        ("publish_date", "publishdate", "fecha_publicacion", "fecha_de_publicacion")
    ),
}
# Display names for the same fields in the CSV and JSON output.
DISPLAY_NAMES = ("Id", "Título", "Autor", "Género", "Precio", "Fecha de publicación")


def parse_catalogs(files: DataFrame) -> DataFrame:
    """Parse the XML documents in ``files``, given as contents or paths, into book records and rejected-file rows."""
    return extract_xml_fields(files, "book", FIELDS)


def convert_books(files: DataFrame, output: str) -> DataFrame:
    """Replace the six ``books`` exports and ``rejected.csv`` in ``output``, and return the books."""
    parsed = stash(parse_catalogs(files), "books")
    books = get_accepted_records(parsed)
    export_df = select_rename(books, dict(zip(FIELDS, DISPLAY_NAMES)))
    tags = {name: field.tags[0] for name, field in zip(DISPLAY_NAMES, FIELDS.values())}
    run_concurrently(
        files.sparkSession,
        lambda: write_csv(get_rejected_files(parsed), f"{output}/rejected.csv"),
        lambda: MultiFormatExporter(output, "books", "book").write(export_df, tags),
    )
    return books


def books_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the catalogs to CSV, JSON and XML in a scratch directory, and return each book's six fields."""
    return convert_books(
        read_table(spark, data_dir, "book_files"), make_scratch_path(spark, "books")
    )
