"""Small document tables written for one test each."""

import pytest

from climawatch.workspace import new_location

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture
def write_tables(spark):
    """Write the given rows as tables and return their folder; tables not given are empty."""

    def write(**rows):
        folder = new_location(spark, "tables")
        for name, schema in TABLES.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, "s", len(text or "")
