"""Text templates: lowercased tokens with numbers, names and units replaced by typed slots.

Token classification is context-free, so a passage maps to the same template wherever it appears.
"""

import unicodedata
from array import array

import pyarrow as pa
import regex
import xxhash

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Maps each arithmetic operator to its canonical form.
CANONICAL_OPERATORS = {
    **{op: op for op in "+-*/=^<>±≤≥≠√"},
    "×": "*",
    "÷": "/",
    "−": "-",
}

# Operators that double as punctuation or markup match only standalone, between two operands, or as a unary minus.
OPERATOR_PATTERN = r"[+=^±≤≥≠√×÷−]|(?<!\S)[-*/<>](?=\s|=|$)|(?<=[\w)])[*/<>](?=[\w(=])|(?<!\p{L})-(?=[\d(])"

# A token is a run of letters, a number, a single character of an unspaced script, a unit symbol, or an operator.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
TOKEN_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}]--[{UNSPACED_SCRIPTS}]]+|\d+(?:[.,:/]\d+)*|[{UNSPACED_SCRIPTS}\p{{Sc}}%°]|{OPERATOR_PATTERN}"
)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, currency and other quantities. Each also matches with a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot ft yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    cent dollar euro yen rupee usd eur
    acre hectare mph degree percent watt kw kwh volt joule calorie kb mb gb
""".split()
IRREGULAR_UNITS = {"inches": "inch", "feet": "foot"}

# Pronouns change when a name is substituted, so they are all normalized to the same token.
PRONOUNS = "he she him her his hers himself herself".split()

# Common words that are capitalized only because they start a sentence, and must not be classified as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every find for from given
    how i if in is it let of on so suppose that the then there these they this to was we what when where which while
    who why with you
""".split()

KNOWN_WORDS = {
    **{op: (canonical, canonical) for op, canonical in CANONICAL_OPERATORS.items()},
    **{word: (word, word) for word in SENTENCE_OPENERS},
    **dict.fromkeys(PRONOUNS, ("they", "they")),
    **{word: (NUMBER, word) for word in NUMBER_WORDS},
    **{word + suffix: (UNIT, word) for word in UNIT_WORDS for suffix in ("s", "")},
    **{plural: (UNIT, word) for plural, word in IRREGULAR_UNITS.items()},
}


def canonicalize_tokens(text: str) -> list[tuple[str, str]]:
    """Return a (template form, value) pair for each token. The two differ only for slots."""
    return [
        _classify_token(token)
        for token in TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text))
    ]


def hashed_tokens(words: list[str]) -> pa.Array:
    """Return, for each word, the packed 64-bit hashes of its tokens' template forms and values."""
    hash_fn = xxhash.xxh3_64_intdigest
    hashes = (
        [
            hash_fn(part.encode())
            for token in canonicalize_tokens(word)
            for part in token
        ]
        for word in words
    )
    return pa.array(
        [array("Q", word_hashes).tobytes() for word_hashes in hashes], pa.binary()
    )


def _classify_token(token: str) -> tuple[str, str]:
    value = token.casefold()
    if value in KNOWN_WORDS:
        return KNOWN_WORDS[value]
    if token[0].isdigit():
        return NUMBER, value
    if token[0].isupper() and not token.isupper():
        return NAME, value
    return (UNIT if unicodedata.category(token[0])[0] in "SP" else value), value
