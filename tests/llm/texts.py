"""Small test corpora. All words, languages and insults in them are synthetic."""

import random
import re
import string

import pyarrow as pa

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

SYLLABLES = {
    "en": "th er on an ing wh ea ly".split(),
    "de": "sch ei un ü ch ß ber au".split(),
    "fr": "é ou eau ç ai que è oi".split(),
    "es": "ñ os ar ez ó ll ci do".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\tWORDS\n",
    "12 34 !!",
    "ÉCOLE école no\u00a0break 日本語 🙂 nul\x00byte",
    "x" * 30_000,
    " ".join(f"w{i % 7001}" for i in range(25_000)),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(COLUMNS, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(COLUMNS)))


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with those an operator uses internally."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "dotted.name"))
    )
