"""A small synthetic training set for the PII tagger, for teams without labelled data.

Examples contain random values in common PII formats, mixed with random words and with non-PII
numbers and capitalized words as negative examples.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Template placeholders: <d4> expands to four digits, <a2-9> to two to nine lowercase letters.
_ALPHABETS = {
    "d": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "U": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_WORD, _PROPER = "<a1-12>", "<A1><a2-10>"
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Lane")

# Each entry is (PII kind, context prefixes, value templates).
_PII_TEMPLATES = [
    (
        "email",
        [""],
        ["<a3-9>@<a4-9>.<a2-3>", "<a3-8>.<a3-8><d0-2>@<a4-8><d0-1>.<a4-8>.<a3>"],
    ),
    ("email", [""], ["<a3-9> [at] <a4-9> [dot] <a2-3>", "<a3-9>(at)<a4-9>.<a2-3>"]),
    (
        "ip",
        [""],
        [":".join(["<h4>"] * 8), "<h4>:<h3-4>::<h2-4>:<h4>", ":".join(["<h2>"] * 6)],
    ),
    ("card", ["", "card "], ["<d16>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>"]),
    (
        "phone",
        ["", "call "],
        ["(<d3>) <d3>-<d4>", "<d3>-<d3>-<d4>", "+<d1-2> (<d3>) <d3>-<d4>"],
    ),
    (
        "phone",
        ["tel: ", "phone ", "fax ", "mobile: "],
        ["<d3>-<d4>", "<d3-5> <d6-8>", "<d10>"],
    ),
    ("identifier", ["", "SSN "], ["<d3>-<d2>-<d4>"]),
    ("identifier", ["passport "], ["<A1-2><d7-8>", "<d9>"]),
    (
        "identifier",
        ["", "IBAN "],
        ["<A2><d18-22>", "<A2><d2> <d4> <d4> <d4> <d4> <d2>"],
    ),
    (
        "name",
        ["Mr. ", "Mrs. ", "Ms ", "Dr. ", "Prof. "],
        [_PROPER, f"{_PROPER} {_PROPER}"],
    ),
    ("name", ["name is ", "Name: "], [f"{_PROPER} {_PROPER}"]),
    (
        "address",
        ["", "at "],
        [f"<d1-4> {_PROPER} {suffix}" for suffix in _STREET_SUFFIXES],
    ),
    (
        "birth_date",
        ["born ", "born on ", "DOB: ", "birth: "],
        ["<d4>-<d2>-<d2>", "<d2>/<d2>/<d4>"],
    ),
    (
        "secret",
        ["password=", "passwd: ", "pwd=", 'secret = "'],
        ["<h12-24>", "<m8-20><d1>"],
    ),
    ("secret", ['token = "', "api_key=", "key: ", "Bearer "], ["<h32-64>", "<m24-48>"]),
    (
        "secret",
        [""],
        ["<A4><U15><d1>", "<A4><U4><d1><U11>", "<a2-4>_<m32-40>", "<a2>-<m32-48>"],
    ),
]
_NON_PII_TEMPLATES = [
    *(
        "<d1-7>",
        "<d4>",
        "<d1-3>%",
        "$<d1-4>.<d2>",
        "<d1-3>,<d3>",
        "(<d1-4>)",
        "<d1-2>:<d2>",
    ),
    *(
        "<d1>.<d1-2>",
        "Version <d1>.<d1>",
        "version <d1>",
        "<d1-3>.<d1-3>.<d1-3>.<d1-5>",
    ),
    *("<d4>-<d2>-<d2>", "on <d2>/<d2>/<d4>", "<d4>-<d4>", "page <d1-3>-<d1-3>"),
    *("order <d6-16>", "invoice <A2>-<d4-8>", "ISBN <d3>-<d1>-<d3>-<d5>-<d1>"),
    *("<d1-3> <d1-3> <d1-3>", "ref <d8-13>", "<d8-13>"),
    *(
        "commit <h40>",
        "md5 <h32>",
        "<h7-64>",
        "<a2-8><d1-3>",
        "<A1-4><d1-4>",
        "<a3-8>=<a3-8>",
    ),
    *(
        "https://<a4-9>.<a3>/<a2-8>/<d1-5>",
        "@<a4-10>",
        "<A2> <A2>-<A2> <d1>.<d1>",
        "<a1-12>###",
    ),
    *(
        f"{_PROPER} {_PROPER}",
        f"{_PROPER} {_PROPER} {_PROPER}",
        f"<d1-4> {_PROPER} {_PROPER}",
    ),
    *(sep.join([_PROPER] * 8) for sep in (" ", ", ", ". ")),
    *("<A1-24>", "<A1-24>!! <A1-12>!!", "<a13-30>", "[<a2-8>]", "[<d1-3>]"),
    *(
        "the name of the",
        "password",
        "a secret",
        "token",
        "key",
        "call",
        "the road",
        "card",
    ),
]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        count = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=count))

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 10)):
        roll = rng.random()
        if roll < 0.15:
            kind, prefixes, templates = rng.choice(_PII_TEMPLATES)
            prefix = rng.choice(prefixes)
            value = _fill_template(rng.choice(templates), rng)
            start = len(text + prefix)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
            text += prefix + value + '"' * prefix.endswith('"')
        else:
            templates = _NON_PII_TEMPLATES if roll < 0.45 else [_WORD] * 7 + [_PROPER]
            text += _fill_template(rng.choice(templates), rng)
        text += rng.choice([" "] * 8 + [", ", ". "])
    return {"text": text.rstrip(), "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 3000, seed: int = 1
) -> DataFrame:
    """Generate synthetic lines of ``text`` labelled with their PII ``spans``."""
    rng = random.Random(seed)
    table = pa.Table.from_pylist([_generate_example(rng) for _ in range(rows)])
    return spark.createDataFrame(table, f"text string, spans {SPANS_TYPE}")
