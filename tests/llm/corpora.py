"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schemas import LONG, TEXT, columns
from tests.builders import create_df

DOCUMENT_SCHEMA = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en ing tion st".split(),
    "south": "ción os as ue ll rr ña do que mi ra bo ja ez".split(),
    "east": "sch ein ung lich keit ver ö ü ß pf tz ge zu".split(),
    "unheard": "kka yy ää xo qi wu ij mbo ngw vv".split(),
}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    added beaten check cluster component copies count cuts digest draw end failed found key kinds
    leader length n_links node offset origin part place point prefix rank reached removed rows share
    shard shingles size spans start surplus taken target text_hash text_no tile verdict weight
    _slice _salt
""".split()


def generate_prose(seed: object, num_words: int, language: str = "north") -> str:
    """Generate a single line of random eight-word sentences."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 8]) for start in range(0, num_words, 8))
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def mutate_text(text: str, seed: object, num_changes: int) -> str:
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, *rows: tuple, names: str = "doc_id text"
) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, names, *rows)


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, and duplicate ids, texts and rows."""
    rows = [(n, generate_prose(n, 80), "north", f"s{n % 2}") for n in range(10, 22)]
    rows += [
        (1, None, "north", "s0"),
        (2, "", None, "s1"),
        (3, " \t\r\n ", "south", None),
        (4, "12 34 !?", "south", ""),
        (5, generate_prose("long", 60_000), "north", "s0"),
        (6, "𝒳😀\0 é " + "x" * 50_000, None, None),
        (None, generate_prose("unnamed", 70), "north", "s1"),
        (None, None, None, None),
        (7, generate_prose("first", 70), "north", "s0"),
        (7, generate_prose("second", 70), "north", "s0"),
        *[(8, generate_prose("repeated", 70), "north", "s1")] * 3,
        (9, generate_prose("repeated", 70), "north", "s1"),
    ]
    return with_conflicting_columns(
        documents(spark, *rows, names="doc_id text lang source")
    )
