"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.comparing import run_sql

# Column names the operators use internally, added to every input to catch name collisions.
CONFLICTING_COLUMNS = """
    row key value score kept votes version spans n_words n_tokens ids length offset rank label component_id
    doc_key content group cell vector a b cut measured trains dotted.name
""".split()

# Null IDs and texts, blank texts, unusual whitespace, non-Latin scripts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCS = [
    (None, "a text without an id"),
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "One"),
    (-5, "Tab\tand\x0bmore\r\nno\xa0break em space \x00 ÉTÉ ΣΟΦΟΣ 漢字 😀"),
    (-6, "the very same row"),
    (-6, "the very same row"),
    (-7, "one id with"),
    (-7, "two different texts"),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words mixed with real stop words, punctuation and line breaks."""
    rng, words = random.Random(seed), []
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.2 else word
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(words).rstrip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def run_reference_sql(statement: str, data_dir: str):
    ctes = ", ".join(
        f"{name} AS (FROM '{data_dir}/{name}.parquet')"
        for name in ("documents", "pages", "embeddings")
    )
    return run_sql(f"WITH {ctes} FROM ({statement})", data_dir)
