"""Small test corpora with known duplicates and edge-case rows. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
FULL_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "block",
    "start",
    "size",
    "node",
    "site",
    "digest",
    "lines",
    "kept",
    "SCORE",
    "a.b",
)

_SYLLABLES = [
    "ka",
    "lo",
    "mir",
    "tun",
    "é",
    "sch",
    "ü",
    "po",
    "ve",
    "ran",
    "dis",
    "qu",
    "中",
    "ol",
    "be",
    "ny",
]


class TextGenerator:
    """A seeded generator of random text with no accidental long repeats."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))

    def prose(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.word()
        return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows covering null, blank and very long text, null and duplicate IDs, duplicate rows and special characters."""
    generator = TextGenerator(99)
    duplicate_text = generator.prose(90)
    null_id_text = generator.prose(90)
    special_char_text = f"\x00 😀 x y\x1c İß\r\n{generator.prose(50)}\x0b\x0c\n\n"
    texts = [
        None,
        "",
        " \t\n",
        "x",
        special_char_text,
        "\n".join(generator.prose(2500) for _ in range(8)),
        duplicate_text,
        null_id_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-2],
        (None, null_id_text),
        (None, None),
        (first_id + 3, generator.prose(70)),
        (-(2**63), "x"),
    ]


def make_repetitive_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, boilerplate, periodic text and repeats near the usual length thresholds."""
    generator = TextGenerator(1)
    original = generator.prose(1500)
    boilerplate = generator.prose(110)
    texts = [
        original,
        original,
        original.replace(" ", "\t \n"),
        *(generator.edited(original, 12) for _ in range(4)),
    ]
    texts += [
        f"{generator.prose(n)} {boilerplate} {generator.prose(60 - n)}"
        for n in range(60)
    ]
    texts += [
        "ha " * 9000,
        "z" * 400,
        "y" * 401,
        " ".join([generator.prose(30)] * 4),
        "no " * 35,
        "oh " * 36,
    ]
    for n_words in (8, 17, 18, 34, 35, 36, 70):
        shared = generator.prose(n_words)
        texts += [
            f"{shared} one{generator.prose(20)}",
            f"{generator.prose(20)}two {shared}",
        ]
    for n_bytes in (199, 200, 399, 400, 401, 799):
        shared = generator.prose(400).encode("ascii", "ignore").decode()[:n_bytes]
        texts += [
            f"{generator.prose(40)}1{shared}2",
            f"3{shared}4{generator.prose(40)}",
        ]
    halves = generator.prose(33), generator.prose(33)
    texts += [
        *halves,
        " ".join(halves),
        "".join(halves),
        *(generator.prose(200) for _ in range(10)),
    ]
    return [*enumerate(texts), *make_edge_case_rows(1000)]


def documents(spark, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    return make_df(spark, rows, schema).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    row = result.first()
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced_columns
    )
