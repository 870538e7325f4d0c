"""Small test corpora and shared reference implementations. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from crawlgauge.llm.tokenizer import get_tokenizer_path
from crawlgauge.operators.frames import create_small_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "document",
    "version",
    "line",
    "lines",
    "position",
    "key",
    "lost",
    "n_dropped",
    "leaks",
    "fingerprint",
    "first",
    "n",
    "group",
    "probabilities",
    "labels",
    "toxic",
    "held_out",
    "score",
    "block",
    "word",
    "count",
    "tie",
    "length",
    "piece",
    "ids",
    "offset",
    "node",
    "bytes",
    "shard",
    "slot",
    "host",
    "segment",
    "_stripe",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(words)
    )


# Null, blank, short, special-character and long texts, plus a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (
        5,
        "  ÉTÉ İstanbul ΟΔΟΣ\N{NO-BREAK SPACE} 中文\x00 🙂 it's!\r\n\nwe'll  see,\x1c <|endoftext|> ",
    ),
    (6, prose(6, 30_000)),
    (7, prose(7, 40)),
    (7, prose(7, 40)),
    (7, prose(8, 40)),
    (None, prose(9, 40)),
    (None, None),
    (-(2**63), "x" * 3000),
    (2**63 - 1, "two words"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
