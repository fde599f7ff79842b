"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.sources.tables import create_small_dataframe

Row = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rows",
        "shard",
        "line",
        "position",
        "hash",
        "hits",
        "start",
        "length",
        "node",
    ),
    *(
        "root",
        "text_key",
        "words",
        "marks",
        "label",
        "trains",
        "other_0",
        "n_words",
        "Score",
    ),
    *("n_tokens", "class_id", "kept_text", "fingerprint", "contaminated", "a.b c"),
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blanks, special characters, long text, duplicate rows and ids."""
    passage = random_text(1, 30)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "one"),
        (1004, f"ÉCOLE İstanbul no-break \x00 \x1c 😀 漢字 next {passage}\n"),
        (1005, random_text(2, 20_000)),
        (1006, "x" * 30_000),
        (1007, "again " * 500),
        (1008, passage),
        (1008, passage),
        (1008, random_text(3, 40)),
        (None, passage),
        (None, random_text(4, 20)),
        (None, None),
        (-(2**63), "again " * 20),
        (2**62, f"  {passage.upper()}\r\n{passage}"),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect(result: DataFrame, *added_columns: str) -> list[tuple]:
    """Assert that passthrough columns are intact, then return id, text and the added columns."""
    passthrough = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert result.columns == ["doc_id", "text", *passthrough, *added_columns]
    rows = result.collect()
    assert all(row[name] == "extra" for row in rows for name in passthrough)
    return [
        tuple(row[name] for name in ("doc_id", "text", *added_columns)) for row in rows
    ]
