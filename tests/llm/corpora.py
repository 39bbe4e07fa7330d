"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import to_multiset, rows

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    _range _right_doc_id _right_source anchor bands block bucket col component component_id copies
    count decoded digest epochs group_size hash identity ids item keep_id kept key label last_key
    log_weight message n_shingles n_tokens out part place rank root row rows score size slot
    source_size spans taken target text_hash text_sha256 tile total toxic weight word word_0
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_WORDS = [
    *_SYLLABLES,
    *(a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "s")),
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate ten-word sentences of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(
        _WORDS, [1 / (n + 5) for n in range(len(_WORDS))], k=num_words
    )
    return " ".join(word + "." * (n % 10 == 9) for n, word in enumerate(words))


# Exceeds the text block size that a task processes at once.
LONG_TEXT = f"{generate_text(0, 2000)}\n" * 450

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " Two  Words\n",
    "no break or\x1cother\x85space\x00",
    "ÉCOLE école İ ß 日本語 👩‍👩‍👧 é",
    "x" * 5000,
]


def corpus(spark: SparkSession, *documents: tuple, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples; source defaults to ``web``."""
    records = [(*document, "web")[:3] for document in documents]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_rows(start_id: int = 1000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicated row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start_id),
        *[(start_id - 1, "said twice")] * 2,
        (None, "has no id"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal column name, plus one whose name requires quoting."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b c"])
    )


def split_words(text: str | None) -> list[str]:
    """Tokenize as the operators do: split on ASCII whitespace and lowercase only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def stored(tables_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def assert_equals_sql(
    df: DataFrame, sql: str, tables_dir: str, table_name: str
) -> None:
    """Assert that column names and rows match a DuckDB query over one sample table."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{tables_dir}/{table_name}.parquet")
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert rows(df) == to_multiset(*expected.fetchall())
