"""Column expressions.  Every function here returns a native Spark Column, so
it stays inside whole-stage code generation and needs no Python at run time."""
from scriptorium.functions.metadata import media_type, metadata_value, render_record
from scriptorium.functions.text import token_counts, tokenize, with_token_counts

__all__ = ["media_type", "metadata_value", "render_record",
            "token_counts", "tokenize",
           "with_token_counts"]
