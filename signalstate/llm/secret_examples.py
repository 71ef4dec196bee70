"""Synthetic labelled findings for bootstrapping on a corpus that has no reviewed findings yet.

All values are randomly generated in the formats of credentials and of common false positives.
They are embedded in text from the corpus, so that the model learns to ignore that text.
"""

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"
# Token prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "hf_",
    "npm_",
    "AIza",
    "eyJ",
)
_SECRET_NAMES = (
    "password passwd pwd pass secret token api_key apikey auth credential private_key "
    "access_key client_secret session_key"
).split()
_NON_SECRET_NAMES = (
    "id name host url path file user email version title class date source".split()
)
_DIGEST_NAMES = "commit sha1 md5 checksum etag revision request_id".split()
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "${SECRET_VALUE}",
    "*" * 12,
    "x" * 12,
    "os.environ[",
)
_CODE_WORDS = (
    "the data server index report client build update main config result value".split()
)
_PROSE_CHARS = 32


class Finding(NamedTuple):
    """A candidate secret ``value`` with its surrounding text and its label."""

    before: str
    value: str
    after: str
    is_secret: bool


def generate_synthetic_findings(
    passages: Sequence[str], count: int, seed: int
) -> list[Finding]:
    """Generate ``count`` findings, 40% of them secrets, with context sampled from ``passages``."""
    generator = _FindingGenerator(" ".join(passages), Random(seed))
    return [
        generator.secret() if i % 5 < 2 else generator.lookalike() for i in range(count)
    ]


class _FindingGenerator:
    def __init__(self, prose: str, rng: Random) -> None:
        self.prose, self.random = prose, rng
        # Random strings simulate words from languages missing from the sampled text.
        self.vocabularies = (
            re.findall(r"[A-Za-z]{2,20}", prose) or _CODE_WORDS,
            _CODE_WORDS + _NON_SECRET_NAMES,
            [
                self._draw(string.ascii_lowercase + "aeiou" * 2, 2, 12)
                for _ in range(2000)
            ],
        )

    def secret(self) -> Finding:
        choice, rand_str = self.random.choice, self._draw
        if self.random.random() < 0.25:
            password = choice([self._phrase("", 2), rand_str(_ALPHANUMERIC, 4, 10)])
            password += rand_str(
                _ALPHANUMERIC + "!#$%&*?" * 4 + string.digits * 3, 4, 8
            )
            scheme = choice(["postgres", "mysql", "https", "amqp"])
            url_affixes = f"{scheme}://{self._phrase('', 1)}:", "@db."
            return self._set(
                password,
                choice([url_affixes, *[self._assignment(_SECRET_NAMES)] * 3]),
                True,
            )
        token = choice(
            [
                choice(_TOKEN_PREFIXES) + rand_str(_ALPHANUMERIC, 20, 48),
                rand_str(_ALPHANUMERIC, 16, 64),
                rand_str(_ALPHANUMERIC + "+/", 28, 86) + choice(["", "=", "=="]),
                ".".join(rand_str(_ALPHANUMERIC + "-_", 16, 44) for _ in range(3)),
                choice(["AKIA", "ASIA"])
                + rand_str(string.ascii_uppercase + string.digits, 16, 16),
            ]
        )
        affixes = self._assignment(_SECRET_NAMES)
        if self.random.random() < 0.15:
            return self._set(
                choice([str.lower, str.upper])(rand_str(_HEX, 24, 64)), affixes, True
            )
        return self._set(
            token, choice([affixes, ("Authorization: Bearer ", ""), ("", "")]), True
        )

    def lookalike(self) -> Finding:
        choice = self.random.choice
        rand_str = self._draw
        phrase = self._phrase
        digits = rand_str(string.digits, 1, 4)
        if self.random.random() < 0.08:
            return self._set(
                choice(_PLACEHOLDERS), self._assignment(_SECRET_NAMES), False
            )
        if self.random.random() < 0.08:
            digest_affixes = [
                self._assignment(_DIGEST_NAMES),
                (choice(_DIGEST_NAMES) + " ", ""),
            ]
            return self._set(rand_str(_HEX, 16, 64), choice(digest_affixes), False)
        host = f"{phrase('', 1)}{digits[:2]}.{phrase('.', 2)}.{choice(['com', 'org', 'net'])}".lower()
        if self.random.random() < 0.15:
            return self._set(
                host, (f"{phrase('.', 2)}{choice(['', '.'])}{digits}@", ""), False
            )
        value = choice(
            [
                f"//{host}/{phrase('/', 3)}/{digits}",
                f"/{phrase('/', 4)}_{digits}.{choice(['txt', 'py', 'html', 'json'])}",
                phrase(" ", 6).title().replace(" ", "") + choice(["", digits]),
                choice([str.lower, str.upper])(phrase(choice("_-."), 5))
                + choice("_-.")
                + digits,
                phrase("", 4)
                + choice(["", ".", "!!", digits, 3 * choice(string.punctuation)]),
                "-".join(rand_str(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
                choice(".-/").join(rand_str(string.digits, 1, 4) for _ in range(4))
                + phrase("-", 1),
            ]
        )
        return self._set(
            value, choice([self._assignment(_NON_SECRET_NAMES), ("", "")]), False
        )

    def _draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def _phrase(self, sep: str, max_words: int) -> str:
        words = self.random.choice(self.vocabularies)
        return sep.join(
            self.random.choices(
                words, k=self.random.randint((max_words + 1) // 2, max_words)
            )
        )

    def _assignment(self, names: Sequence[str]) -> tuple[str, str]:
        choice = self.random.choice
        name = choice(["", "", self._phrase("", 1) + "_"]) + choice(names)
        quote = choice(['"', "'", ""])
        operator = choice(["=", " = ", ": ", '": '])
        return choice([str.lower, str.lower, str.upper])(name) + operator + quote, quote

    def _set(self, value: str, affixes: tuple[str, str], is_secret: bool) -> Finding:
        offset = self.random.randrange(len(self.prose) + 1)
        sep = self.random.choice("   \n")
        n_chars = self.random.choice([0, *[_PROSE_CHARS] * 7])
        before = (
            self.prose[max(offset - n_chars, 0) : offset]
            + sep * bool(n_chars)
            + affixes[0]
        )
        after = affixes[1] + sep * bool(n_chars) + self.prose[offset : offset + n_chars]
        return Finding(before, value, after, is_secret)
