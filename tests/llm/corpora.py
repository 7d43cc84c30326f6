"""Small test corpora. All text is synthetic, including the corrupted samples."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.sources.inputs import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed ing tion ly wh".split(),
    "de": "en sch ein ung keit lich ber ü ß pf tz ach".split(),
    "fr": "é è que eau oi ment aux elle ier ç ou ai".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    fingerprint component_id root score size target copies rate plan start length ids seed kept
    label weight draw verdict features row_id row_hash bounds _row_id _row_hash _bounds _lane _size
    _plan _copy _source _language _shard odd.name
""".split()


def generate_prose(seed: object, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def generate_junk_text(seed: int, num_words: int = 120) -> str:
    """Generate low-quality text using one of three noise patterns, selected by `seed`."""
    words = generate_prose(("junk", seed), num_words).split()
    variants = [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)]
    return variants[seed % len(variants)]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    padded_rows = [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
    return create_small_df(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENT_SCHEMA
    )


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its `doc_id`."""
    return make_documents(spark, list(enumerate(texts)))


def make_labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a labels DataFrame from (doc_id, label) tuples."""
    return create_small_df(spark, rows, "doc_id long, label int")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c ", "de", ""),
    (4, "12 345 !?", "en", "web"),
    (5, "Word", "en", "web"),
    (6, "ÄÖ two\x1cWORDS \x00 😀 漢字", "de", None),
    (7, generate_prose("long", 110_000), "en", "books"),
    (8, generate_prose("twice"), "en", "web"),
    (8, generate_prose("twice"), "en", "web"),
    (None, generate_prose("nameless", lang="de"), "de", "web"),
    (-(2**63), generate_prose("least", lang="fr"), "fr", "books"),
    (2**63 - 1, generate_prose("greatest"), None, "web"),
]
