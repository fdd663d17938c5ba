"""Synthetic PII training examples, for teams with no labelled data of their own.

Values are generated randomly from templates, where # is a digit, ^ an uppercase letter, & a lowercase
letter, ~ 2 to 8 lowercase letters, * a hex digit, ? a letter or digit, and % an integer from 0 to 255.
"""

import random
import re
import string
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcask.sources.inline import create_inline_table

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_HEX, _RANDOM = "*" * 8, "?" * 8
# Each entry is (kind, prefixes, value templates). A kind of None marks hard negatives that only
# resemble PII. An empty prefix means that the value needs no preceding context.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("", "write to", "email"),
        ("~@~.~", "~.~@~.~", "~##@~.~", "~.##@~#.~.~"),
    ),
    (
        "ip",
        ("", "from host", "address"),
        ("%.%.%.%", "%.%.%.%", "##.%.##.%", "%.##.#.##"),
    ),
    (
        "card",
        ("", "", "card", "card number", "visa"),
        (
            "#" * 16,
            "#" * 15,
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    (
        "phone",
        ("", "", "call", "phone", "tel."),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
        ),
    ),
    (
        "phone",
        ("call", "phone", "tel.", "fax", "mobile"),
        ("###-####", "#" * 10, "##### ######"),
    ),
    ("national_id", ("", "SSN", "social security number"), ("###-##-####",)),
    ("national_id", ("SSN", "passport", "passport number"), ("#########", "^########")),
    (
        "account",
        ("", "IBAN", "account"),
        ("^^## #### #### #### #### ##", "^^" + "#" * 20),
    ),
    (
        "secret",
        ("token =", "api_key:", "secret =", "password:", "Bearer"),
        (_HEX * 4, _HEX * 5, _HEX * 8, _RANDOM * 2, _RANDOM * 3, "~_" + _RANDOM * 4),
    ),
    (
        "name",
        ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "my name is"),
        ("^~", "^~ ^~", "^~ ^~"),
    ),
    (
        "address",
        ("", "lives at", "ship to"),
        (
            "### ^~ Street",
            "## ^~ Road",
            "#### ^~ Avenue",
            "## ^~ ^~ Lane",
            "# ^~ Street",
        ),
    ),
    (
        None,
        ("", "version", "Version", "BY-NC", "section"),
        ("#", "#.#", "#.#.#", "##.##", "v#.#"),
    ),
    (
        None,
        ("", "in", "on", "since"),
        ("####", "####-##-##", "##/##/####", "####-####", "(####)"),
    ),
    (
        None,
        ("", "page", "order", "total"),
        ("##", "###", "#####", "########", "#" * 10, "### ###"),
    ),
    (
        None,
        ("", "commit", "checksum", "ISBN"),
        (_HEX, _HEX * 4, _HEX * 5, "###-#-###-#####-#"),
    ),
    (
        None,
        ("", "see", "the", "is"),
        ("^~ ^~", "^~ ^~ ^~", "^^^ ^^^^^ ^^", "## ^~ ~", "^~ Street"),
    ),
    (None, ("^&.", "^&&.", "^&&&.", "^~."), ("^~", "^~ ^~", "^~ ^~")),
    (None, ("&&.", "&&&.", "is.", "Is.", "my ~ is", "~ is"), ("^~", "^~ ~", "^~ ^~")),
    (
        None,
        ("", "see", "the"),
        ("~.~", "~.~/~", "~-~", "~_~", "@~", "(~)", "~#", "-", "+"),
    ),
    (
        None,
        ("call", "card", "token", "password", "name is", "account", "phone"),
        ("~", "~ ~"),
    ),
)
_COMMON_WORDS = "the of and to in is was for on at by with from that it a my".split()
_WORD_TEMPLATES = ("&", "&&", "&&", "&&&", "~", "~", "~", "~~", "~~~", "~~~~~")
_RUN_WORDS = 80


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 1_800, seed: int = 0
) -> DataFrame:
    """Generate short synthetic lines of ``text``, each labelled with its PII ``spans``.

    A third are PII-free prose in sentence, title or upper case, so that the model does not rely on
    capitalization alone. A few extra lines of many capitalized words discourage overlong spans.
    """
    rng = random.Random(seed)
    case_fns = rng.choices([str, str, str.title, str.upper], k=num_rows // 3)
    examples = [
        (case_fn(" ".join(_generate_prose(rng, 14))), []) for case_fn in case_fns
    ]
    specs = islice(cycle(_EXAMPLE_TEMPLATES), num_rows - len(examples))
    examples += [_generate_example(rng, *spec) for spec in specs]
    examples += [
        (_fill_template(rng, f"^{'&' * size} " * _RUN_WORDS), []) for size in range(12)
    ]
    return create_inline_table(spark, examples, StructType.fromDDL(EXAMPLE_SCHEMA))


def _generate_example(
    rng: random.Random, kind: str | None, prefixes: tuple, templates: tuple
) -> tuple:
    before = (
        " ".join(
            filter(
                None, [*_generate_prose(rng), _fill_template(rng, rng.choice(prefixes))]
            )
        )
        + " "
    )
    value = _fill_template(rng, rng.choice(templates))
    after = rng.choice([" ", " ", ", ", ". "]) + " ".join(_generate_prose(rng))
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return before + value + after, [span] if kind else []


def _generate_prose(rng: random.Random, max_words: int = 4) -> list[str]:
    words, starts_sentence = [], rng.random() < 0.5
    for _ in range(rng.randint(0, max_words)):
        word = _fill_template(
            rng, rng.choice(rng.choice([_WORD_TEMPLATES] * 2 + [_COMMON_WORDS]))
        )
        word = word.title() if starts_sentence else word
        starts_sentence = rng.random() < 0.3
        words.append(word + "." * starts_sentence)
    return words


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "&": lambda: rng.choice(string.ascii_lowercase),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
        "*": lambda: rng.choice("0123456789abcdef"),
        "?": lambda: rng.choice(string.ascii_letters + string.digits),
        "%": lambda: str(rng.randrange(256)),
    }
    return re.sub(r"[#^&~*?%]", lambda match: generators[match[0]](), template)
