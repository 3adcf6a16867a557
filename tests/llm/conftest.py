"""Small tables that the tests build, written where the operators read them."""

from __future__ import annotations

import pytest

SCHEMAS = {
    # The last columns are extra ones, named like columns that the operators use inside.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, part string, "
                 "digest string, doc string, places string, kept int, label int, fold int",
    "labels": "doc_id bigint, quality int, toxic int, text string, fold int",
    "pages": "page_id bigint, url string, html string, host string, address string, rule string, a string",
    "embeddings": "vec_id bigint, embedding array<float>, label int, id bigint, unit string, size int, code string",
}


@pytest.fixture
def stored(spark, tmp_path):
    """A function that stores rows as tables and gives their folder; columns left out are null."""
    def store(**tables):
        for name, schema in SCHEMAS.items():
            width = len(schema.split(", "))
            rows = [(*row, *[None] * (width - len(row))) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return store
