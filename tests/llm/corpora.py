"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "kept",
    "digest",
    "score",
    "place",
    "spans",
    "start",
    "lines",
    "copies",
    "_hash",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "Two  words\n",
    "\n\nÉcole ÉCOLE école ΟΔΟΣ İstanbul straße",
    "it's we'll THEY'RE 'tis 1,234.5 ½ ²",
    "tabs\tand\x0bfeeds\x0cand\x1cseparators\x00too\x7f",
    "no break   em　wide \u0085next   line   ",
    "日本語のテキスト。 😀👩‍👩‍👧 مرحبا \U000e0041\U0010ffff",
    "before  <|endoftext|> after<|startoftext|><|endoftext|>\n\n <|ENDOFTEXT|> <| # ## #",
    "trailing space ",
    " leading space",
    "a" * 3000,
]


def split_lowercase_words(text):
    return WORD.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_sentence(seed, n_words, vocab_size=5000):
    """Return a single line of random words ending in a period."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words)) + "."


def make_edge_case_rows():
    """Return (id, text) pairs covering nulls, a very long text, duplicate texts, rows and ids, and int64 boundary ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS)) + [
        (100 + n, make_sentence(n, 12 + 9 * n)) for n in range(12)
    ]
    long_text = "\n".join(make_sentence(1000 + n, 60) for n in range(1000))
    rows += [
        (200, long_text),
        (201, make_sentence(3, 39)),
        (202, make_sentence(50, 70)),
        (202, make_sentence(50, 70)),
        (202, make_sentence(51, 30)),
    ]
    return rows + [
        (None, make_sentence(52, 25)),
        (None, make_sentence(4, 48)),
        (None, None),
        (-(2**63), "low"),
        (2**63 - 1, "high"),
    ]


def table(spark, rows, clashing=False):
    """Create a DataFrame with up to three partitions from (id, text) or (id, text, source) tuples."""
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            "source string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    padded_rows = [
        (*(*row, None)[:3], *(["mine"] * len(extra_columns))) for row in rows
    ]
    return spark.createDataFrame(padded_rows, schema).coalesce(3)


def to_multiset(rows, *columns):
    """Return the given columns of `rows` as a multiset of tuples."""
    return Counter(tuple(row[name] for name in columns) for row in rows)
