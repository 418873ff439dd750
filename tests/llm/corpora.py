"""Small test corpora. All texts, including toxic language and malformed characters, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "Two  Words\n",
    "ÉCOLE école 🙂 \u00a0wide\u2003space \u0085 ▁marked",
    "nul\x00inside and <|endoftext|>\n\n<|endoftext|> it's  'll \n\n  end ",
    "x" * 3000,
    " ".join(f"w{n % 977}" for n in range(60_000)),
]

# Column names that the operators use internally or add to their output.
CLASHING_NAMES = """
    a band cell class copies count document group ids key label length member origin phase query
    rate row score segment size text_id tokens topic word""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "another text"),
        (None, "no id"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must ignore, to expose column name collisions."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def words_of(text: str | None) -> list[bytes]:
    """Split text into words on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    syllables = ["ba", "ke", "li", "mo", "nu", "pra", "sto", "vé", "zan", "qui"]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one."""
    is_positive = pd.Series(list(labels)) == 1
    mean_rank = pd.Series(list(scores)).rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
