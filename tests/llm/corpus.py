"""Small test corpora. All texts are synthetic, generated from syllables."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F

from decklens.llm.documents import document_key

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": ["th", "ing", "er", "an", "wh", "ou", "st", "ly", "ed", "sh"],
    "south": ["ción", "os", "ña", "ue", "do", "ra", "mi", "ez", "ll", "ja"],
    "east": ["жа", "ко", "ни", "ст", "вы", "лю", "ре", "да", "чи", "мо"],
}
# Names that collide with the operators' internal columns, and names that need quoting.
EXTRA_COLUMNS = [
    "doc",
    "Count",
    "node",
    "size",
    "at",
    "key",
    "pool",
    "chunk",
    "turn",
    "_salt",
    "a.b",
    "two words",
]
LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed, num_words, language="north"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def reference_tokenise(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, duplicates, and repeated or extreme ids."""
    duplicate_text = f"{generate_text('twice', 30)}\n{generate_text('twice again', 30)}"
    long_text = "\n".join(generate_text(f"long {line}", 100) for line in range(200))
    return [
        (900, None, "north", "web"),
        (901, "", "north", "web"),
        (902, " \t\r\n\x0b\x0c", None, None),
        (903, "12 + 34", "south", "web"),
        (904, duplicate_text, "north", "web"),
        (904, duplicate_text, "north", "web"),
        (905, generate_text("one id", 40), None, None),
        (905, generate_text("same id", 40), "north", "books"),
        (None, generate_text("no id", 40), "north", "books"),
        (None, duplicate_text, "north", None),
        (None, None, None, None),
        (906, long_text, "north", "books"),
        (907, "x" * 5000, "north", "web"),
        (-(2**63), "É é 😀 \x00 ǅ", "south", ""),
        (2**63 - 1, "Word", "north", "web"),
    ]


def frame(spark, rows, partitions=3):
    """Build a documents DataFrame from tuples and add `EXTRA_COLUMNS`. Fields after `text` are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows], CORPUS_SCHEMA
    )
    docs = spark.createDataFrame(
        table if rows else [], "doc_id bigint, text string, lang string, source string"
    )
    return docs.repartition(partitions).withColumns(
        {name: F.lit(name) for name in EXTRA_COLUMNS}
    )


def sorted_distinct_docs(docs):
    """Return the distinct `(doc_id, text)` pairs, sorted by document key."""
    ordered = docs.select(document_key(), "text").distinct().orderBy("doc").collect()
    return [(row.doc.doc_id, row.text) for row in ordered]


def assert_extra_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in EXTRA_COLUMNS)
