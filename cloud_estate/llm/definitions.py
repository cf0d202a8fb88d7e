"""DuckDB SQL definitions for the queries that can be expressed in plain SQL."""

from pathlib import Path

NEAR_DUPLICATE_DOCUMENTS = (
    Path(__file__).with_name("near_duplicate_documents.sql").read_text()
)
NEAR_DUPLICATE_EMBEDDINGS = (
    Path(__file__).with_name("near_duplicate_embeddings.sql").read_text()
)
