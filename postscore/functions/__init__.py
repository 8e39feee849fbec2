"""Column -> Column building blocks."""

from postscore.functions.columns import (
    class_label,
    count_author_entries,
    document_id,
    epoch_to_iso,
    fake_probability,
    find_author,
    json_object,
    null_location,
    parse_iso_instant,
    seconds_between,
    utc_date,
)
from postscore.functions.text import (
    DEFAULT_STOP_WORDS,
    code_points,
    model_tokens,
    normalize_whitespace,
    remove_stop_words,
    tokenize,
    word_count,
)

__all__ = [
    "DEFAULT_STOP_WORDS",
    "class_label",
    "code_points",
    "count_author_entries",
    "document_id",
    "epoch_to_iso",
    "fake_probability",
    "find_author",
    "json_object",
    "model_tokens",
    "normalize_whitespace",
    "null_location",
    "parse_iso_instant",
    "remove_stop_words",
    "seconds_between",
    "tokenize",
    "utc_date",
    "word_count",
]
