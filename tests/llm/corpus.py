"""Synthetic texts and shared test helpers."""

import random
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession

from tests.compare import create_df
from tripleloom.llm.tokens import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnorstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "one TWO three",
    "  two  spaces ,\ttabs\n\nand lines \n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "no\u00a0break \u00a0 line\u2028separator \u3000 next\u0085 line",
    "日本語 の 文章 🙂 🙂🙂 𝔘nicode",
    "nul\x00byte \x00 \x1c it's we'll 3.14 <|endoftext|>  <|endoftext|> x",
    "x" * 3000,
    generate_text(1, 30_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


@cache
def _library(tokenizer: Tokenizer) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(tokenizer.definition)


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text in one call to the `tokenizers` library."""
    return _library(tokenizer).encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
