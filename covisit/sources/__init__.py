"""Readers and writers for raw inputs and stored outputs."""

from covisit.sources.tables import read_table, table_path
from covisit.sources.views import (
    VIEW_TABLE_SCHEMA,
    VIEW_DOCUMENT_SCHEMA,
    read_view_table,
    read_view_documents,
    read_interactions,
)
from covisit.sources.text import (
    read_lines,
    read_key_value_lines,
    read_sequence_files,
    read_skip_patterns,
    write_key_values,
    write_lines,
    lines_with_offsets,
)
from covisit.sources.documents import write_documents, read_documents
from covisit.sources.pair_scores import (
    PAIR_SCORE_SCHEMA,
    write_pair_scores,
    read_pair_scores,
    write_pair_scores_text,
    read_pair_scores_text,
)

__all__ = [
    "read_table",
    "table_path",
    "VIEW_TABLE_SCHEMA",
    "VIEW_DOCUMENT_SCHEMA",
    "read_view_table",
    "read_view_documents",
    "read_interactions",
    "read_lines",
    "read_key_value_lines",
    "read_sequence_files",
    "read_skip_patterns",
    "write_key_values",
    "write_lines",
    "lines_with_offsets",
    "write_documents",
    "read_documents",
    "PAIR_SCORE_SCHEMA",
    "write_pair_scores",
    "read_pair_scores",
    "write_pair_scores_text",
    "read_pair_scores_text",
]
