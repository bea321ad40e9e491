"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = "\n".join(f"line {number} of a very long text" for number in range(6000))

# Null, empty, blank, long and non-ASCII texts; a duplicate row, a duplicate id, and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\n"),
    (903, LONG_TEXT),
    (904, "Ünïcödé ΣΑΣ 🙂 漢字 no\x1cbreak\r\n"),
    (905, "a row that is delivered twice, and is more than fifty bytes long"),
    (905, "a row that is delivered twice, and is more than fifty bytes long"),
    (905, "another text under the same id"),
    (None, "a row that is delivered twice, and is more than fifty bytes long"),
    (None, "a text that has no id"),
    (-(2**63), "the least id"),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row block packed key code size kept step tree root matches license dice passage start stop "
    "perplexity threshold component_id fingerprint group_size text_sha256 origin row_no target "
    "document stored order piece given data count _slice _at _key_hash"
).split()

_SYLLABLES = "ka lo mi ren tu sha vel or an is ble the".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words from a fixed set of syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id, text`` and ``extra_ddl`` fields, plus conflicting columns."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
    )
    return df.coalesce(3).select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
