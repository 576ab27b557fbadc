"""A small synthetic labelled dataset for bootstrapping a PII tagger.

All names, numbers and keys are randomly generated from the templates below.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from alertloom.sinks.tables import create_small_dataframe

OUTSIDE = "O"

# A template is literal text with alternatives (a|b) and placeholders for random characters: <9> a
# digit, <A> an uppercase letter, <K> either, <x> a hex digit, <k> a letter or digit and <s> a
# symbol, each with an optional count as in <9:3>; <w>, <W> and <U> are a lowercase, capitalized
# and uppercase word. Each entry is (prefix template, label, value template).
_PII_TEMPLATES = [
    ("(Mr|Mrs|Ms|Dr|Prof)(.|.|)", "name", "<W>(| <W>)"),
    ("(Name:|Contact:|Author:|Patient:)", "name", "<W> <W>"),
    ("(my|My|her|his) name is", "name", "<W>(| <W>)"),
    (
        "(|at|Address:)",
        "address",
        "(<9>|<9:2>|<9:3>|<9:4>) <W> (Street|Avenue|Road|Lane|Drive)",
    ),
    (
        "(|call|Phone:|Tel.|Fax:)",
        "phone",
        "(<9:3>-<9:3>-|<9:3>.<9:3>.|[<9:3>] <9:3>-)<9:4>",
    ),
    (
        "(Phone:|Tel.|Tel:|Fax:|Mobile:)",
        "phone",
        "(<9:10>|<9:11>|<9:3> <9:7>|<9:5> <9:6>)",
    ),
    ("(|SSN|SSN:)", "ssn", "<9:3>-<9:2>-<9:4>"),
    (
        "(born|born on|Born|DOB|DOB:)",
        "birthdate",
        "(<9:2>/<9:2>/<9:4>|<9:4>-<9:2>-<9:2>)",
    ),
    ("(|IBAN|IBAN:)", "iban", "(<A:2><9:20>|<A:2><9:22>|<A:2><9:2><A:4><9:14>)"),
    (
        "(token|secret|password|api_key)( =|:)",
        "secret",
        '("<x:40>"|"<k:32>"|<x:32>|<k:20>)',
    ),
    ("", "secret", "(password|secret|token|api_key)=(<x:18>|<x:32>|<k:12>|<k:24>)"),
    ("", "secret", "(AKIA<K:16>|ghp_<k:36>|sk-<k:40>)"),
]

# Hard negatives: text that resembles PII but should not be tagged.
_NON_PII_TEMPLATES = [
    "(Version|version|Release) <9>(|.<9>|.<9>.<9:2>)",
    "(|on|Updated) (<9:2>/<9:2>/<9:4>|<9:4>-<9:2>-<9:2>)",
    "(|page|in|No.) (<9>|<9:2>|<9:3>|<9:4>|<9:6>|<9:10>|<9:16>|<9:3>-<9:4>|<9:4>-<9:4>)",
    "(<9>.<9:2>|<9:2>.<9>|<9:2>,<9:3>|<9:5>|<9:4> <9:2>|<9:5> <9>.<9:3>)",
    "($<9:2>.<9:2>|<9:2>%|<9:2>:<9:2>|[<9:3>]|[<9:4>]|<9:3>.<9:2>.<9:3>.<9:3>)",
    "(|<9:2>|<9:4>) <W> <W>(| <W>| <W> <W>)",
    "(<U>|<U> <U>|<A:2> <A:2>-<A:2>|<U><U><U>|<A:3><9:2>)",
    "(<w><w><w>|<W><w><w><w>|<w>_<w>|<w>-<w>|<W>-<W>-<W>:|<w><9:2>)",
    '(<w> = <9:2>|<w> = "<w>"|<w>=<w>|"<w>"|<W>: <W> <W>)',
    "(https://<w>.example/<w>|<w>@<w>.example|<w>.<9:2>@<w><9>.<w>.example)",
    "(name|name is|password|token|secret|call|born|Street|Road|Drive|Contact|Author|Phone|ms|dr)",
]

_FILLER_TEMPLATE = "(<w>|<w>|<w>|<W>|<W>|<U>|<A>|<s>)(||||.|.|,|<s>|<s:2>|<s:3>)"
_ENDING_TEMPLATE = "(|||.|,)"

_ALPHABETS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "x": "0123456789abcdef",
    "k": string.ascii_letters + string.digits,
    "s": string.punctuation,
}
_CASES = {"w": str.lower, "W": str.capitalize, "U": str.upper}


def generate_labelled_examples(
    spark: SparkSession, rows: int = 2_500, seed: int = 0
) -> DataFrame:
    """Generate rows of aligned ``words`` and ``labels``; each label is a PII kind or ``OUTSIDE``."""
    rng = random.Random(seed)
    lines = [
        tuple(map(list, zip(*_generate_line(rng), strict=True))) for _ in range(rows)
    ]
    return create_small_dataframe(
        spark, "words array<string>, labels array<string>", lines
    )


def _generate_line(rng: random.Random) -> list[tuple[str, str]]:
    """Generate a line of filler words, half the time with one PII value and two hard negatives."""

    def sample_filler(min_words: int, max_words: int) -> list[tuple[str, str]]:
        return [(_FILLER_TEMPLATE, OUTSIDE)] * rng.randint(min_words, max_words)

    if rng.random() < 0.5:
        parts = sample_filler(1, 5)
    else:
        prefix, label, value = rng.choice(_PII_TEMPLATES)
        phrases = [[(prefix, OUTSIDE), (value + _ENDING_TEMPLATE, label)]]
        phrases += [
            [(template + _ENDING_TEMPLATE, OUTSIDE)]
            for template in rng.sample(_NON_PII_TEMPLATES, 2)
        ]
        first, second, third = rng.sample(phrases, 3)
        parts = (
            sample_filler(0, 2)
            + first
            + sample_filler(1, 2)
            + second
            + sample_filler(1, 2)
            + third
        )
        parts += sample_filler(0, 2)
    return [
        (word, label)
        for template, label in parts
        for word in _fill_template(template, rng).split()
    ]


def _fill_template(template: str, rng: random.Random) -> str:
    """Render a template with random values.

    Parentheses delimit alternatives, so literal parentheses are written as square brackets.
    """

    def expand_placeholder(match: re.Match) -> str:
        if match[1] in _CASES:
            letters = rng.choices(string.ascii_lowercase + "é", k=rng.randint(2, 9))
            return _CASES[match[1]]("".join(letters))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2] or 1)))

    variant = re.sub(
        r"\((.*?)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"<(\w)(?::(\d+))?>", expand_placeholder, variant).translate(
        str.maketrans("[]", "()")
    )
