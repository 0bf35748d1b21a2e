"""Helpers for building test documents. All text here is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "Ünïcödé   spaces stay 𝔘 inside\x00 words",
    "line one\n\nline one\r\nline one",
    "a" * 3000,
    "ha " * 2000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vor", "e", "nix", "pa"),
):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_texts_df(spark, rows, conflicting_cols=()):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows.

    Each name in ``conflicting_cols`` adds a dummy column for testing name collisions.
    """
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["unrelated"] * len(rows), pa.string())
            for name in conflicting_cols
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_turns_df(spark, rows, conflicting_cols=()):
    """Build a DataFrame like ``make_texts_df``, from ``(conv_id, turn, role, text)`` rows."""
    col_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    schema = pa.schema(col_types | dict.fromkeys(conflicting_cols, pa.string()))
    records = [
        dict(zip(col_types, row)) | dict.fromkeys(conflicting_cols, "unrelated")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def stored(folder, table, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
