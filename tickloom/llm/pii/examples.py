"""Synthetic training texts for teams without labelled data. All names and numbers are fictitious.

Names are random syllables, so the model cannot memorise them. It has to learn from their context
and propagate labels between mentions.
"""

import re
from random import Random
from string import ascii_uppercase, digits

from tickloom.llm.pii.patterns import Span

# Context phrases that signal an entity. `{kind}` is the entity placeholder; `|` separates phrases.
_CUES = re.split(
    r"\s*\|\s*",
    """my name is {person} | name: {person} | named {person} | signed by {person}
    | written by {person} | author: {person} | contact {person} | dear {person} | hello {person}
    | regards, {person} | sincerely, {person} | patient {person} | customer {person}
    | I am {person} | Mr. {person} | Mrs. {person} | Ms. {person} | Dr. {person} | Prof. {person}
    | {person} said | {person} wrote | Herr {person} | Frau {person} | ich heiße {person}
    | mein Name ist {person} | Monsieur {person} | Madame {person} | je m'appelle {person}
    | señor {person} | señora {person} | me llamo {person}
    | lives at {address} | address: {address} | ship to {address} | {address} | at {address}
    | call {local_phone} | phone: {local_phone} | Tel. {local_phone} | fax {local_phone}
    | mobile {local_phone} | at {local_phone} | {local_phone}
    | account {account} | card {account} | SSN {account} | number is {account} | {account}
    | {account} | born on {birth_date} | born {birth_date} | date of birth: {birth_date}
    | DOB {birth_date} | geboren am {birth_date}""",
)
# Number formats: # is a digit and ^ is an uppercase letter.
_DATE_FORMATS = (
    "19##-0#-1#",
    "0#/2#/19##",
    "1#.0#.20##",
    "# March 19##",
    "June 1#, 19##",
)
_FORMATS = {
    "local_phone": ("(###) ###-####", "###-###-####", "###.###.####", "0## #### ####"),
    "account": ("###-##-####", "#" * 16, "#### #### #### ####", "^^" + "#" * 20),
    "birth_date": _DATE_FORMATS,
}
_NON_PII_NUMBER_FORMATS = (
    *_DATE_FORMATS,
    *("#" * length for length in range(1, 12)),
    *(
        "#.#",
        "#.##.#",
        "##:##",
        "#,###,###",
        "19##-20##",
        "###-###",
        "##.###.#.###",
        "^#",
        "v#",
    ),
)
_STREET_SUFFIXES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
)
_FUNCTION_WORDS = """
    a and are as at be by for from in is it my not of on or that the this to was with am auf das
    der die ein ist mit und von avec dans de est et la le les pour un con del el en es los me que
""".split()
_PRONOUNS = ("I", "You", "He", "She", "It", "We", "They")
_SEPARATORS = (*[" "] * 12, ", ", ", ", ": ", "; ", "! ")
_SYLLABLES = [
    consonant + vowel for consonant in "bdfghjklmnprstvz" for vowel in "aeiou"
]


def generated_example(seed: int) -> tuple[str, list[Span]]:
    """Generate a text with up to four entities and return it with their spans.

    Non-PII capitalised words and numbers are mixed in as negative examples.
    """
    rng = Random(seed)
    topics = [_generate_name(rng) for _ in range(3)]
    phrases = [[(_generate_non_pii_text(rng, topics), None)] for _ in range(8)]
    for cue in rng.sample(_CUES, rng.randint(0, 4)):
        prefix, kind, suffix = re.split("[{}]", cue)
        value = _generate_entity(rng, kind)
        phrases.append([(prefix, None), (value, kind), (suffix, None)])
        if kind == "person":
            mentions = rng.choices(value.split(), k=rng.choice([0, 0, 1, 2, 3, 8]))
            phrases += [[(_randomise_case(rng, mention), kind)] for mention in mentions]
    rng.shuffle(phrases)

    text, spans = "", []
    for phrase in phrases:
        phrase_start = len(text)
        text += "".join(
            word + rng.choice(_SEPARATORS) for word in _generate_filler_words(rng)
        )
        for segment, kind in phrase:
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(text) + segment.startswith("("),
                        len(text) + len(segment),
                    )
                )
            text += segment
        text += "".join(
            rng.choice(_SEPARATORS) + word for word in _generate_filler_words(rng)
        )
        text += rng.choice([". ", ". ", ".\n", "\n", ", "])
        text = (
            text[:phrase_start] + text[phrase_start].upper() + text[phrase_start + 1 :]
        )
    return text, spans


def _generate_entity(rng: Random, kind: str) -> str:
    if kind == "person":
        return " ".join(_generate_name(rng) for _ in range(rng.choice([1, 2, 2, 2, 3])))
    if kind == "address":
        house_number = rng.randrange(1, 10 ** rng.randint(1, 4))
        return f"{house_number} {_generate_name(rng)} {rng.choice(_STREET_SUFFIXES)}"
    return _generate_number(rng, rng.choice(_FORMATS[kind]))


def _generate_non_pii_text(rng: Random, topics: list[str]) -> str:
    title_words = [_generate_name(rng), rng.choice(_FUNCTION_WORDS).title(), *topics]
    return rng.choice(
        [
            _randomise_case(rng, rng.choice(topics)),
            " ".join(rng.choices(title_words, k=rng.randint(1, 3))),
            " ".join([rng.choice(title_words)] * rng.choice([1, 1, 2, 6])),
            " ".join([*_generate_filler_words(rng), _generate_name(rng)]).upper(),
            f"{rng.choice(_PRONOUNS)} {rng.choice(['said', 'wrote', 'is', 'was'])}",
            _generate_number(rng, rng.choice(_NON_PII_NUMBER_FORMATS)),
            f"{rng.choice([*title_words, 'on'])} {_generate_number(rng, rng.choice(_NON_PII_NUMBER_FORMATS))}",
        ]
    )


def _generate_filler_words(rng: Random) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.6
            else _generate_name(rng).lower()
        )
        for _ in range(rng.randint(0, 3))
    ]


def _generate_name(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4))).title()


def _randomise_case(rng: Random, word: str) -> str:
    return rng.choices([word, word.upper(), word.lower()], weights=[8, 1, 1])[0]


def _generate_number(rng: Random, template: str) -> str:
    placeholders = {"#": digits, "^": ascii_uppercase}
    return "".join(rng.choice(placeholders.get(char, char)) for char in template)
