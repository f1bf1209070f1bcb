"""Synthetic words and documents for tests."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ri to mo na shi ru ke wa yo".split(),
    "bb": "sch ber ung ein ach pf tz ge lich ö".split(),
    "cc": "eau ion ré ou ai ent elle que è ier".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "\x00\x00 nul \x00",
    "naïve 日本語のテキスト 🙂 İ non-breaking spaces ",
    "a" * 3000,
    "ab " * 1000,
]


def words(seed, count, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed, n_words, lang="aa"):
    return " ".join(words(seed, n_words, lang))


def replace_random_words(text, seed, n_edits):
    """Return the text with randomly chosen words replaced by synthetic ones."""
    rng, tokens = random.Random(seed), text.split()
    for word in words(f"edit{seed}", n_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def insert_insults(text, seed, count=3):
    """Return the text with synthetic insults inserted at random positions."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(count):
        tokens.insert(
            rng.randrange(len(tokens) + 1),
            rng.choice(["grumph", "blargle", "snivvet", "dratkin"]),
        )
    return " ".join(tokens)
