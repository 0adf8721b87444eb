"""Small test corpora. All texts, names and credentials here are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key doc owner rank size score position fingerprint words start spans kept verdict place slice origin "
    "target toxic draw count key recurring measures"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


PASSAGE = generate_text(900, 70)
ITEM = generate_text(901, 30)
TEXT_WITH_SECRETS = '😀 Token = "0123456789abcdef0123" secret=short apikey:token=abcdefghijkl AKIAMADEUPMADEUP00 AKIA0'
EDGE_CASE_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, None),
    (3, ""),
    (None, generate_text(902, 9)),
    (4, "ka"),
]
EDGE_CASE_LABELS = [
    (1, 0),
    (2, 0),
    (3, 0),
    (31, 1),
    (31, 0),
    (None, 1),
    (4, None),
    (999, 1),
]
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80), "aa", "web"),
    (1, generate_text(1, 80), "aa", "web"),
    (2, generate_text(1, 80), "aa", "Web"),
    (3, f"{generate_text(3, 40)} {PASSAGE}", None, None),
    (3, f"{PASSAGE}\n{generate_text(4, 41)}", "aa", "web"),
    (4, None, "aa", "web"),
    (5, "", "bb", ""),
    (6, " \t\r\n\x0b\x0c ", None, "books"),
    (7, "one", "bb", "books"),
    (8, "Two WORDS", "bb", "books"),
    (9, "12 345 -- ?! #*$ %&|<>", "bb", "é"),
    (10, "ab" * 300, "aa", "web"),
    (15, "xyz" * 40, "aa", "web"),
    (11, "echo " * 200, "aa", "web"),
    (
        12,
        "same line here\n" * 5 + "same line here\r\n\n \n \n" + generate_text(12, 30),
        "aa",
        None,
    ),
    (
        13,
        "ÄÖÜ Straße İΣΑΣ 😀😀 a b c d e\x1cf ́g é \x00 漢字 it's <|endoftext|>x " * 8,
        "bb",
        "😀",
    ),
    (14, f"{generate_text(14, 60_000)} {PASSAGE}", "aa", "web"),
    (21, f"{generate_text(21, 17)} {ITEM.upper()} {generate_text(22, 5)}", "aa", "￿"),
    (22, TEXT_WITH_SECRETS, "aa", "web"),
    (31, f"You are a stupid idiot. {generate_text(31, 30)}", "aa", "web"),
    (-(2**63), PASSAGE, "aa", "web"),
    (2**63 - 2, f"{PASSAGE} {PASSAGE}", "aa", "books"),
    (None, f"{generate_text(40, 20)} {PASSAGE}", "aa", "web"),
    (None, None, None, None),
]


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for name, fields in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in tables.get(name, [])], pa.schema(fields)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_stored_documents(corpus_dir: str) -> list[dict]:
    """Read a corpus's documents table as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


def make_documents(spark, texts):
    """Create a documents DataFrame with zero-based IDs, three partitions and conflicting column names."""
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )
    return with_conflicting_columns(docs_df.repartition(3))


def with_conflicting_columns(docs_df):
    """Add a column for each name that the operators use internally, plus one whose name needs quoting."""
    return docs_df.selectExpr(
        "*",
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )


def to_multiset(rows, num_columns: int | None = None) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, optionally keeping only the first ``num_columns`` columns."""
    return Counter(
        tuple(row)[:num_columns]
        for row in (rows if isinstance(rows, list) else rows.collect())
    )
