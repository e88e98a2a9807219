"""Training data for the secret tagger: corpus passages with synthetic secrets and hard negatives.

Real corpora contain few secrets and no labels for them. Injecting random secrets, in the formats
and contexts in which credentials leak, gives exact labels within in-domain text. Every value
comes from a seeded generator; none is a real credential.
"""

import random
import string
from collections.abc import Iterator, Sequence

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"

# Key names used for credentials and for non-sensitive settings.
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key secret_key private_key"
    " client_secret auth_token access_token db_password credential signing_key"
).split()
_NON_SECRET_NAMES = (
    "name user host port path version title id timeout language region color email url date class"
).split()
# Key-value assignment formats.
_ASSIGNMENT_TEMPLATES = (
    '{} = "\0"',
    "{}=\0",
    "{}: \0",
    '"{}": "\0",',
    "{} = '\0'",
    "export {}=\0",
    "--{} \0",
)
# Other contexts that indicate a secret.
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer \0",
    "Authorization: Basic \0",
    "postgres://admin:\0@db.example.com/app",
    "https://deploy:\0@git.example.org",
    "the password is \0",
)
# Public prefixes of widely used token formats.
_SECRET_PREFIXES = (
    "ghp_",
    "gho_",
    "sk_live_",
    "sk-",
    "xoxb-",
    "glpat-",
    "AIza",
    "npm_",
    "hf_",
)
_NON_SECRET_PHRASES = (
    "the password is required",
    "a secret ingredient",
    "token = None",
    'password = ""',
    "password: required",
    "api_key = settings.api_key",
    "Licensed under the Apache License, Version 2.0.",
    "Copyright (c) 2021, CC BY-SA 4.0",
    "UTF-8 and SHA256 on x86_64",
)

# Operators and delimiters that separate identifiers in source code.
_OPERATORS = (*".._((=[/-", "._", ").", "()", ", ", " = ", " == ", ": ")

Example = tuple[bytes, list[tuple[int, int]]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, placeholder: str
) -> Iterator[Example]:
    """Yield ``count`` texts with the byte spans of their injected secrets.

    Most are prose with a few insertions; some have almost no prose, like configuration files.
    """
    rng = random.Random(0)
    for i in range(count):
        words = (passages[i % len(passages)] if passages else "").split(" ")
        is_config = rng.random() < 0.3
        parts = [
            (word, "", " ") for word in words[: rng.randrange(3) if is_config else None]
        ]
        for _ in range(rng.randint(1, 5) if is_config else rng.randrange(4)):
            if rng.random() < 0.4:
                prefix, value, suffix = _generate_secret(rng)
            else:
                prefix = _generate_hard_negative(rng, words, placeholder)
                value = ""
                suffix = ""
            suffix += (
                "\n" if is_config else rng.choice([" ", " ", " ", "\n", ". ", ", "])
            )
            parts.insert(rng.randint(0, len(parts)), (prefix, value, suffix))
        text, spans = b"", []
        for prefix, value, suffix in parts:
            text += prefix.encode()
            if value:
                spans.append((len(text), len(text) + len(value)))
            text += (value + suffix).encode()
        yield text.rstrip(), spans


def _random_string(
    rng: random.Random, alphabet: str, min_len: int, max_len: int | None = None
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len or min_len)))


def _random_assignment_template(rng: random.Random, names: Sequence[str]) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper(), name.title()])
    )


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Return (prefix, secret, suffix). Only distinctive formats may appear without context."""
    distinctive = [
        rng.choice(_SECRET_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        _random_string(rng, _ALPHANUMERIC, 20, 64),
        _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
        _random_string(rng, _ALPHANUMERIC + "+/", 30, 60) + rng.choice(["", "=", "=="]),
        "eyJ"
        + ".".join(_random_string(rng, _ALPHANUMERIC + "-_", 17, 44) for _ in range(3)),
    ]
    ambiguous = [
        _random_string(rng, _ALPHANUMERIC, 8, 16),
        _random_string(rng, _HEX, 24, 64).upper(),
        _random_string(rng, string.ascii_lowercase, 5, 9)
        + _random_string(rng, string.digits, 1, 4),
        rng.choice("!#$%&*").join(
            _random_string(rng, _ALPHANUMERIC, 4, 8) for _ in range(2)
        ),
    ]
    roll = rng.random()
    if roll < 0.25:
        return "", rng.choice(distinctive), ""
    template = (
        rng.choice(_SECRET_CONTEXT_TEMPLATES)
        if roll < 0.45
        else _random_assignment_template(rng, _SECRET_NAMES)
    )
    prefix, _, suffix = template.partition("\0")
    return prefix, rng.choice(distinctive + ambiguous), suffix


def _generate_hard_negative(
    rng: random.Random, words: Sequence[str], placeholder: str
) -> str:
    """Generate a non-secret, such as a number, address, code snippet or mention of secrets."""

    def word() -> str:
        letters = "".join(filter(str.isalpha, rng.choice(words)))
        return letters or _random_string(rng, string.ascii_lowercase, 3, 9)

    def digits(min_len: int, max_len: int | None = None) -> str:
        return _random_string(rng, string.digits, min_len, max_len)

    def identifier() -> str:
        stem = word()
        return rng.choice(
            [stem, stem.title(), stem + word().title(), stem[0].upper(), "self"]
        )

    value = rng.choice(
        [
            f"{word()}.{digits(1, 3)}@{word()}{digits(0, 1)}.example.com",
            f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
            ".".join(digits(1, 3) for _ in range(rng.randint(2, 4))),
            f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            "-".join(_random_string(rng, _HEX, size) for size in (8, 4, 4, 4, 12)),
            f"https://{word()}.example.org/{word()}/{digits(1, 6)}?page={digits(1)}",
            rng.choice(["", "_", "-"]).join(word() for _ in range(rng.randint(2, 6))),
            "".join(word().title() for _ in range(rng.randint(2, 5))),
            "".join(word().upper() for _ in range(rng.randint(2, 5))),
            word() + digits(1, 4),
            digits(1, 15),
            word(),
        ]
    )
    roll = rng.random()
    if roll < 0.15:
        return rng.choice(
            [
                *_NON_SECRET_PHRASES,
                _random_assignment_template(rng, _SECRET_NAMES).replace(
                    "\0", placeholder
                ),
            ]
        )
    if roll < 0.35:
        return (
            "".join(
                identifier() + rng.choice(_OPERATORS) for _ in range(rng.randint(1, 7))
            )
            + identifier()
        )
    return (
        _random_assignment_template(rng, _NON_SECRET_NAMES).replace("\0", value)
        if roll < 0.6
        else value
    )
