"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion wh sh ly".split(),
    "de": "sch ung ein ch ver keit lich ä ü ß tz pf ie ge be zu".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по пр ер ос ал".split(),
}

Rows = list[tuple[int | None, str | None]]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random words built from the language's syllables."""
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"new{rng.randrange(30)}"]])
    return " ".join(words)


@cache
def odd_rows() -> Rows:
    """Return edge cases: null or duplicate IDs and rows; null, empty, wordless or very long text."""
    rng = random.Random(0)
    normal_text = generate_text(rng, 80)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-2, "?! 12 ... #$%"),
        (-1, "Ünï 𠮷野家 İK e\u0301 a\x00b\u00a0c\u2028d\x1fe <|endoftext|> it's"),
        (2**40, generate_text(rng, 220_000)),
        (-7, normal_text),
        (-7, normal_text),
        (-7, "one"),
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows of `doc_id`, `text` and, optionally, `lang` and `source`."""
    return make_dataframe(
        "doc_id bigint, text string, lang string, source string", rows
    ).coalesce(3)


def make_labels_df(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with `doc_id` and `label` columns."""
    return make_dataframe("doc_id bigint, label int", rows)


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return docs.withColumns({name: F.lit("mine") for name in column_names.split()})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def normalize_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a public tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return reference token IDs by encoding the full text with the `tokenizers` library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def compute_crc32(token_ids: list[int]) -> int:
    """Return the CRC-32 checksum of token IDs encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
