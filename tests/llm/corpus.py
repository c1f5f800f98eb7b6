"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from pairmill.session import create_local_df
from pairmill.sources.tables import table_path

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion".split(),
    "de": "sch ein ung ich ge ver keit ä ü ß pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ый".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = "size shard slot range key place block before spans label draw start length ids row contamination".split()
# Vectors that are invalid for every operator when the expected dimension is 3.
EDGE_CASE_VECTORS = list(
    enumerate(
        [
            None,
            [0.5, None, 0.5],
            [0.5, float("nan"), 0.5],
            [float("-inf"), 0.5, 0.5],
            [],
            [0.5],
            [0.5] * 4,
        ],
        -9,
    )
)


def make_sentence(rng, n_words, language="en"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate_text(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = make_sentence(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_junk_text(rng, n_words):
    """Generate synthetic low-quality text: symbol-heavy, all caps, or a single repeated word."""
    words = make_sentence(rng, n_words).split()
    variants = (
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
        [words[0]] * n_words,
    )
    return " ".join(rng.choice(variants))


def make_edge_case_texts():
    rng = random.Random(99)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "é",
        "É",
        "a\0b",
        "\U0001f600 漢字 x y",
        "12 34 !?",
        "w" * 70_000,
    ]
    return [
        *texts,
        make_sentence(rng, 30_000),
        "line\n\nline\r\nline\n \nline",
        "tail \n",
    ]


def documents(spark, texts, first_id=0):
    return make_documents_df(spark, list(enumerate(texts, first_id)))


def make_documents_df(spark, rows):
    """Create a ``doc_id, text`` DataFrame with extra columns that collide with internal column names."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    return docs_df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def embeddings(spark, rows):
    """Create a ``vec_id, embedding`` DataFrame with extra columns that collide with internal column names."""
    embeddings_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    return embeddings_df.withColumns(
        {
            name: lit("extra")
            for name in ("x", "cluster", "distance", "node", "count", "pos")
        }
    )


def corpus_table(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()
