"""Helpers for building small test corpora. All texts here are synthetic."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "identity",
        "document",
        "row",
        "kept",
        "lines",
        "words",
        "tokens",
        "n_words",
        "owner",
    ),
    *(
        "fingerprint",
        "contaminated",
        "hit_words",
        "lm",
        "licenses",
        "content",
        "count",
        "a.b",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\n\v\f",
    "one",
    "Two WORDS",
    "a b c a b c a b c",
    "ÄÖÜ İstanbul ẞ ΣΊΣΥΦΟΣ no\u00a0break next\u0085line wide\u3000space",
    "日本語のテキスト 😀😀😀 e\u0301 👩\u200d👩\u200d👧",
    "nul\x00inside \x1c\x1d \x7f",
    "it's we'll I'M  two  spaces   three \n \n trailing  ",
    "<|endoftext|> </s> <s> <unk>",
    "same line\nsame line\r\n\nsame line\n \n ",
    "### $$$ | <b> 100% a&b *",
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(_generate_word(word_id) for word_id in word_ids)


def replace_random_words(text, seed, changes=1):
    """Return the text with ``changes`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = _generate_word(rng.randrange(10**6))
    return " ".join(words)


def make_edge_case_corpus(*extra_texts):
    """Return (id, text) pairs: the edge cases, a very long text, a very long word, then extras."""
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 30_000),
                "x" * 20_000,
                *extra_texts,
            ]
        )
    )


def make_document_table(rows):
    """Build an Arrow table of documents from tuples of id, text and an optional source."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": next(iter(source), None),
            "n_chars": 0,
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark, rows, clashing=False):
    """Build a multi-partition DataFrame of documents, optionally with conflicting column names."""
    table = make_document_table(rows)
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def write_folder(folder, **tables):
    """Write each Arrow table to ``<name>.parquet`` and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_sample_documents(folder):
    """Read the documents table in ``folder`` as (id, text) pairs."""
    table = pq.read_table(Path(folder) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    values = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values) == len(rows)
    return (
        values if len(columns) > 1 else {key: value for key, (value,) in values.items()}
    )


def reference_connected_components(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def _generate_word(word_id):
    digest = hashlib.md5(str(word_id).encode()).digest()
    return "".join(chr(ord("a") + byte % 26) for byte in digest[: 3 + word_id % 6])
