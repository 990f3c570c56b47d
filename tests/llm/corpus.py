"""Helpers for building small synthetic corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  ONE\tone\n\n\none ",
    "  leading and trailing   ",
    "a" * 1001 + " " * 37 + "b",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße ǅ ﬁ e\u0301 \u0301x",
    "語言模型 без пробелов\u00a0nbsp \u00a0 x\u2003 y\x85 z\x1c w ▁ ▁mark",
    "😀 👩\u200d👩\u200d👧 \U0010ffff \x00 nul �",
    "it's I'LL 12345 3.14 a-b_c!!!",
    "<|endoftext|>x  <|startoftext|> <|ENDOFTEXT|> <s></s><unk><0x41>",
    "line\r\nbreaks;\r\n\r\n{\r",
]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": rest[0] if rest else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents, using each text's index as its ``doc_id``."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one whose name needs quoting."""
    return docs.withColumns({name: F.lit("extra") for name in (*names, "a.b")})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_texts(data_dir: str) -> list[str]:
    """Read the document texts in ``data_dir``, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate words from a synthetic vocabulary in which short words are frequent."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))
