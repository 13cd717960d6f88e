"""Synthetic labelled sentences for training the PII model when no annotated text is available.

All people and numbers are fictitious. In a template, ``#`` is any digit, ``%`` is a non-zero digit
and ``^`` is an uppercase letter. Placeholders such as ``{word}`` and ``{Word}`` are filled in by
``_ExampleGenerator``.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.filler import generate_filler_word, generate_filler_words
from stockflow.llm.pii_names import GIVEN_NAMES, NON_PERSON_NOUNS
from stockflow.llm.pii_patterns import LUHN_DOUBLED

EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Maps each entity kind to its context prefixes and format templates.
_ENTITY_TEMPLATES = {
    "email": (
        ("", "", "", "email: ", "contact ", "write to ", "<"),
        (
            "{word}@{word}.{zone}",
            "{word}.{word}@{word}.{zone}",
            "{word}.##@{word}#.{word}.{zone}",
            "{word}##@{word}.{word}.{zone}",
            "{Word}_{Word}@{word}-{word}.{zone}",
            "{word}+{word}@{word}.{zone}",
            "{word} [at] {word} [dot] {zone}",
            "{word}(at){word}(dot){zone}",
            "{word} at {word} dot {zone}",
        ),
    ),
    "ip": (
        ("", "", "", "IP ", "host ", "from "),
        ("{octet}.{octet}.{octet}.{octet}",),
    ),
    "card": (
        ("", "", "", "card ", "card number: ", "Visa "),
        (
            "################",
            "################",
            "3##############",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ),
    ),
    "phone": (
        ("", "", "", "call ", "Tel. ", "phone: ", "fax "),
        (
            "+% (###) ###-####",
            "+% ### ### ####",
            "+%-###-###-####",
            "+%# ## #### ####",
            "+%# # ## ## ## ##",
            "+%##########",
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    "national_id": (("", "SSN ", "SSN: ", "number "), ("###-##-####",)),
    "iban": (
        ("", "IBAN ", "IBAN: ", "account "),
        (
            "^^####################",
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
            "^^## #### #### #### #### ####",
        ),
    ),
    "person": (
        (
            *("Mr. ", "Mr ", "Mrs. ", "Mrs ", "Ms. ", "Dr. ", "Dr ", "Prof. "),
            *("Herr ", "Frau ", "Mme ", "Sr. ", "Sra. ", "my name is ", "Name: "),
        ),
        (
            "{Word}",
            "{Word} {Word}",
            "{Word} {Word}",
            "{Word} {Word}-{Word}",
            "{Word} ^. {Word}",
        ),
    ),
    "address": (
        ("", "at ", "lives at ", "Address: "),
        (
            "% {Word} {way}",
            "%# {Word} {way}",
            "%## {Word} {way}",
            "%### {Word} {Word} {way}",
        ),
    ),
    "birth_date": (
        ("born ", "born on ", "DOB: ", "DOB ", "date of birth: "),
        ("19##-0%-1#", "1#/0%/19##", "2#.0%.19##", "% {Word} 19##"),
    ),
}
# Full names without a preceding title, and capitalised phrases that are not person names.
_UNTITLED_NAME_TEMPLATES = (
    (
        "write to ",
        "ask ",
        "contact ",
        "call ",
        "Dear ",
        "signed by ",
        "thanks to ",
        "spoke with ",
    ),
    ("{Word} {Word}", "{Word} {Word}", "{Word} {Word}-{Word}", "{Word} ^. {Word}"),
)
_KNOWN_NAME_TEMPLATES = (
    *["{Given} {Word}"] * 4,
    "{Given} {Word}-{Word}",
    "{Given} ^. {Word}",
)
_NON_PERSON_TEMPLATES = (
    "{Word} {Thing}",
    "{Thing} {Thing}",
    "{Given} {Thing}",
    "{Given} {Word} {Thing}",
)
_HEADING_TEMPLATES = (
    "{Word} {Word}",
    "the {Word} {Word}",
    "in {Word} {Word}",
    *["{Title}"] * 2,
    "{TITLE}",
)
# Negative examples: numbers and cue words that are not PII.
_NON_PII_TEMPLATES = (
    *(
        "%",
        "%#",
        "%##",
        "19##",
        "20##",
        "%####",
        "%#####",
        "%######",
        "%#,###",
        "%,###,###",
    ),
    *(
        "%.#",
        "%#.##",
        "0.######",
        "%.#########",
        "$%#.##",
        "%# km",
        "%#-%#",
        "19##-20##",
        "%#/%##",
    ),
    *(
        "Version %.#",
        "version %",
        "v%.#.#",
        "%.#.##",
        "%.#.####.#",
        "^^-^^ %.#",
        "^^^-####",
    ),
    *(
        "20##-0%-1#",
        "on 1#/0%/20##",
        "2#.0%.20##",
        "on % {Word} 20##",
        "1#:##",
        "1#:##:##",
    ),
    *(
        "20##-0%-1# 1#:##:##",
        "ISBN 978-#-####-####-#",
        "order %#######",
        "id %########",
    ),
    *(
        "{hex}",
        '"{hex}"',
        "{word}_%#",
        "@{word}",
        "{word}.{zone}/%###",
        "% %# % %#",
        "+%#",
        "(%#)",
    ),
    *(
        "%# {Word} {Word}",
        "% {Word}",
        "Chapter %",
        "the name of {Word}",
        "dot {word}",
        "%# ms",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and labelled ``spans``, deterministic per seed."""
    generator = _ExampleGenerator(seed)
    return spark.createDataFrame(
        [generator.example() for _ in range(count)], EXAMPLE_SCHEMA
    )


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list[tuple[str, int, int]]]:
        text = generate_filler_words(self, self.randrange(4))
        spans = []
        for _ in range(self.randint(1, 2)):
            text += " " if text else ""
            if self.random() < 0.1:
                text += self._fill(self.choice(_HEADING_TEMPLATES))
            elif self.random() < 0.08:
                text += self.choice(("", *_UNTITLED_NAME_TEMPLATES[0])) + self._fill(
                    self.choice(_NON_PERSON_TEMPLATES)
                )
            elif self.random() < 0.15:
                name = self._fill(self.choice(_KNOWN_NAME_TEMPLATES))
                text += (
                    self._fill(self.choice(("", "", "{Word} ", "{Word}, ", "{Word}: ")))
                    + name
                )
                spans.append(("person", len(text) - len(name), len(text)))
            elif self.random() < 0.4:
                text += self._fill(self.choice(_NON_PII_TEMPLATES))
            else:
                kind = self.choice(["email", "phone", "person", *_ENTITY_TEMPLATES])
                is_untitled = kind == "person" and self.random() < 0.5
                prefix, template = map(
                    self.choice,
                    (
                        _UNTITLED_NAME_TEMPLATES
                        if is_untitled
                        else _ENTITY_TEMPLATES[kind]
                    ),
                )
                if kind == "person" and not is_untitled and self.random() < 0.3:
                    prefix = self.choice(_UNTITLED_NAME_TEMPLATES[0]) + prefix
                entity = self._fill(template)
                if kind == "card" and self.random() < 0.5:
                    entity = _with_check_digit(entity)
                text += prefix + entity
                spans.append((kind, len(text) - len(entity), len(text)))
            text += self.choice(
                [*[""] * 8, ".", ".", ",", ",", ";", ")", ">", "!!", "***", " |"]
            )
            if num_trailing_words := self.randrange(4):
                text += " " + generate_filler_words(
                    self, num_trailing_words, opening=text.endswith(".")
                )
        return text, spans

    def _fill(self, template: str) -> str:
        return re.sub(r"[#%^]|\{\w+\}", lambda match: self._value(match[0]), template)

    def _value(self, placeholder: str) -> str:
        match placeholder:
            case "#":
                return self.choice(string.digits)
            case "%":
                return self.choice(string.digits[1:])
            case "^":
                return self.choice(string.ascii_uppercase)
            case "{octet}":
                return str(self.randrange(self.choice((10, 100, 256, 256))))
            case "{hex}":
                return self.randbytes(self.choice((4, 8, 20))).hex()
            case "{zone}":
                return self.choice(
                    ("com", "com", "org", "net", "edu", "de", "fr", "es", "io")
                )
            case "{way}":
                return self.choice(
                    ("Street", "Street", "Road", "Avenue", "Lane", "Drive", "Blvd")
                )
            case "{Title}":
                words = (
                    generate_filler_words(self, self.choice((1, 1, 2, 4, 6)))
                    .title()
                    .split()
                )
                return " ".join(self.choices(words, k=self.randint(3, 24)))
            case "{TITLE}":
                return generate_filler_words(self, self.randint(5, 20)).upper()
            case "{Given}":
                return self.choice(GIVEN_NAMES).capitalize()
            case "{Thing}":
                return self.choice(NON_PERSON_NOUNS).capitalize()
            case "{Word}":
                return generate_filler_word(self).capitalize()
        return generate_filler_word(self)


def _with_check_digit(number: str) -> str:
    digits = [int(digit) for digit in number[:-1] if digit.isdigit()]
    total = sum(LUHN_DOUBLED[digit] for digit in digits[::-2]) + sum(digits[-2::-2])
    return number[:-1] + str(-total % 10)
