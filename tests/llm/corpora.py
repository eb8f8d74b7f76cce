"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.tokenizing import DEFAULT_TOKENIZER
from touchline.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row key keys count score threshold rejected fingerprint component_id place order lot tokens
    n_tokens weight epoch block bucket lane sketch hash start part cut others edits odd.name
""".split()

# Texts built from the fragments most likely to break a tokenizer or word splitter.
EDGE_CASE_TEXTS = strategies.lists(
    strategies.sampled_from(
        [
            *" \n\t\r.,!'-aZ7é€𝔘İ\x00\x1c\x85\xa0  　",
            "  ",
            "'s",
            "'ll",
            "the",
            "<|endoftext|>",
        ]
    ),
    max_size=40,
).map("".join)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, skewed toward the start of the vocabulary."""
    return " ".join(f"w{int(vocabulary ** rng.random())}x" for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, blanks, long texts and duplicates."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 60)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\v\f", "en", "a"),
        (4, "One", "de", "b"),
        (5, "Two  WORDS\n", None, "b"),
        (-6, "Ünï É 𝔘 no\xa0break \x00 <|endoftext|>", "fr", None),
        (2**62 + 1, "\n".join(random_text(rng, 300) for _ in range(200)), "en", "a"),
        (8, duplicate_text, "en", "a"),
        (8, duplicate_text, "en", "a"),
        (9, duplicate_text, "en", "c"),
        (None, random_text(rng, 30), "en", "c"),
        (10, "x" * 20_000, "en", ""),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_literal_df(spark, rows_with_length, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def ascii_lower(text: str) -> str:
    return text.translate(_TO_LOWER)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
