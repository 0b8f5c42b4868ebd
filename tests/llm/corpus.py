"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df

SYLLABLES = {
    "soft": ("la", "mi", "no", "ve", "su", "ri"),
    "hard": ("krz", "tsch", "ök", "pfu", "gd", "ax"),
    "greek": ("λο", "γο", "σα", "πι", "θε", "ων"),
}

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "12 34 — !!! 🙂",
    "  Leading,\tand trailing SPACE \n",
    "Café café ÉCOLE İß ΟΔΟΣ. \x00 \x1c don't !'s <|endoftext|> 漢字かな",
    "a" * 30_000,
    "Many words, again. " * 20_000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "shard",
        "slot",
        "size",
        "row",
        "position",
        "count",
        "key",
        "set_id",
        "label",
    ),
    *("component_id", "rank", "offset", "n", "word", "ids", "_right_doc_id", "a.b"),
)


def generate_text(seed, num_words, language="soft"):
    """Generate a text of `num_words` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(3, 6))) for _ in range(num_words)
    )


def with_replaced_words(text, positions, prefix="changed"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark, rows, partitions=3):
    """Create a DataFrame from texts (IDs start at 0) or (doc_id, text, lang, source) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    padded_rows = [(*row, None, None)[:4] for row in rows]
    schema = "doc_id bigint, text string, lang string, source string"
    return create_literal_df(spark, padded_rows, schema).repartition(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
