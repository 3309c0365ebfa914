"""Small synthetic corpora for the tests."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.graphs import table

Rows = list[tuple[int | None, str | None]]

# Synthetic texts covering whitespace variants, non-Latin scripts, special tokens and single words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no break space\u0085 here\x1c \x00 nul",
    "É É é İ K ß 漢字 かな 🙂 🙂\r\n\r\n  indented \n",
    "it's  we'll 'd <|endoftext|> a  <|endoftext|>\n\n <|endoftext|>",
    "back\\slash $1 \\E (a|b) [x]",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def random_prose(rng: random.Random, count: int) -> str:
    """Generate random words from a vocabulary large enough that no passage repeats by chance."""
    return " ".join(
        "".join(rng.choices("aeioulmnrstké", k=rng.randint(3, 8))) for _ in range(count)
    )


def random_chinese_text(rng: random.Random, count: int) -> str:
    """Generate random Chinese characters with no whitespace."""
    return "".join(map(chr, rng.choices(range(0x4E00, 0x5A00), k=count)))


def with_edge_case_rows(texts: list[str], seed: int = 0) -> Rows:
    """Assign random ids to ``texts`` and ``EDGE_CASE_TEXTS``, adding a duplicate row, a duplicate id and null ids."""
    rng = random.Random(seed)
    rows = list(
        zip(
            rng.sample(range(-20, 2**40), len(texts) + len(EDGE_CASE_TEXTS)),
            texts + EDGE_CASE_TEXTS,
        )
    )
    rows += [
        rows[0],
        (rows[1][0], random_prose(rng, 60)),
        (None, texts[2]),
        (None, random_prose(rng, 60)),
        (None, None),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string").coalesce(3)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append the end-of-text token id."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
