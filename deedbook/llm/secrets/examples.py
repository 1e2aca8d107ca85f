"""Synthetic labelled findings for use when no labelled data is available. All values are randomly generated."""

from collections.abc import Callable
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from deedbook.llm.secrets.candidates import Finding

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_WORDS = "user data main config load read server client test value item path build cache index view form list".split()
_SYLLABLES = "the and in er on an re ou es st en que la de ich ung tion keit ber sch ble ment ly ci eau é ñ ü".split()
# Token prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
)

_SECRET_NAMES = (
    "password passwd pwd db_pass passphrase secret client_secret secret_key token auth_token access_token api_key"
    " apikey access_key private_key credentials"
).split()
_NON_SECRET_NAMES = (
    "id request_id uuid commit sha256 md5 checksum etag digest revision trace version path image integrity filename"
    " cache_key sort_key author"
).split()
_ASSIGNMENTS = (
    '{} = "|"',
    "{}=|\n",
    "{}: |\n",
    '"{}": "|",',
    "{} => '|',",
    "export {}='|'",
    "?{}=| ",
    "the {} is | ",
)
_SECRET_CONTEXTS = (
    "Authorization: Bearer |\n",
    "Authorization: Basic |\n",
    "X-Api-Key: |\n",
    "PRIVATE KEY-----\n|\n-----",
)
_NON_SECRET_CONTEXTS = (
    "commit |\n",
    "sha256:| ",
    "https://example.org/|/",
    'data:image/png;base64,|"',
    "order | ",
    "(|)",
)
_NEUTRAL_CONTEXTS = (" | ", "\n|\n", ' "|" ', " |. ")
_SCHEMES = ("postgres", "mysql", "mongodb", "redis", "amqp", "ftp", "https")
_PLACEHOLDERS = (
    *(
        "<your-{}>",
        "YOUR_{}_HERE",
        "${{{}}}",
        "{{{{{}}}}}",
        "os.environ[",
        "config.get(",
        "self.{}",
        "get_{}()",
    ),
    *(
        "x" * 8,
        "X" * 24,
        "*" * 8,
        "changeme",
        "example",
        "required",
        "string",
        "undefined",
        "REDACTED",
        "invalid",
    ),
)


def generate_labelled_findings(count: int, seed: int = 0) -> list[tuple[Finding, bool]]:
    """Generate ``count`` pairs of ``(finding, is_secret)``. Deterministic for a given ``seed``."""
    generator = _ExampleGenerator(seed)
    templates: list[tuple[bool, Callable[[], str], Callable[[], str]]] = [
        (True, generator.secret_assignment, generator.opaque),
        (True, generator.secret_assignment, generator.digest),
        (True, generator.secret_assignment, generator.password),
        (True, generator.secret_assignment, generator.branded),
        (
            True,
            generator.one_of(_NEUTRAL_CONTEXTS + _SECRET_CONTEXTS),
            generator.branded,
        ),
        (True, generator.one_of(_SECRET_CONTEXTS), generator.opaque),
        (True, generator.login, generator.password),
        (False, generator.secret_assignment, generator.placeholder),
        (False, generator.secret_assignment, generator.word),
        (False, generator.login, generator.placeholder),
        (False, generator.one_of(_SECRET_CONTEXTS), generator.placeholder),
        (False, generator.one_of(_NEUTRAL_CONTEXTS), generator.long_word),
        (False, generator.other_assignment, generator.digest),
        (False, generator.other_assignment, generator.identifier),
        (False, generator.one_of(_NON_SECRET_CONTEXTS), generator.opaque),
        (
            False,
            generator.one_of(_NEUTRAL_CONTEXTS + _NON_SECRET_CONTEXTS),
            generator.digest,
        ),
        (
            False,
            generator.one_of(_NEUTRAL_CONTEXTS + _NON_SECRET_CONTEXTS),
            generator.identifier,
        ),
    ]
    examples = []
    for is_secret, make_context, make_value in generator.choices(templates, k=count):
        before, after = make_context().split("|")
        examples.append(
            (
                Finding(
                    generator.prose() + before, make_value(), after + generator.prose()
                ),
                is_secret,
            )
        )
    return examples


class _ExampleGenerator(Random):
    def one_of(self, choices: tuple[str, ...]) -> Callable[[], str]:
        return lambda: self.choice(choices)

    def run(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def word(self) -> str:
        return "".join(
            self.choices(self.choice([_SYLLABLES, _WORDS]), k=self.randint(1, 4))
        ) + self.choice(["", "."])

    def prose(self) -> str:
        text = "".join(
            self.word() + self.choice("   \n") for _ in range(self.choice([0, 1, 6]))
        )
        return self.choice([text, text, text.capitalize(), text.upper()])

    def assignment(self, names: list[str]) -> str:
        name = self.choice(["", "", f"{self.choice(_WORDS)}_"]) + self.choice(names)
        return self.choice(_ASSIGNMENTS).format(
            self.choice([name, name, name.upper(), name.title().replace("_", "")])
        )

    def secret_assignment(self) -> str:
        return self.assignment(_SECRET_NAMES)

    def other_assignment(self) -> str:
        return self.assignment(_NON_SECRET_NAMES)

    def login(self) -> str:
        return f"{self.choice(_SCHEMES)}://{self.run(ascii_lowercase, 2, 4, 5, 8)}:|@{self.choice(_WORDS)}.example.org/"

    def long_word(self) -> str:
        """Generate a compound word with occasional uppercase syllables, or a long number."""
        syllables = [
            self.choice([s] * 9 + [s.upper()])
            for s in self.choices(_SYLLABLES, k=self.randint(7, 14))
        ]
        return self.choice(
            ["".join(filter(str.isascii, syllables)), self.run(digits, 16, 16, 18, 20)]
        )

    def opaque(self) -> str:
        alphabet = self.choice(
            [
                _ALPHANUMERIC,
                _ALPHANUMERIC + "+/",
                _ALPHANUMERIC + "-_",
                ascii_lowercase + digits,
            ]
        )
        return self.run(alphabet, 16, 20, 24, 32, 40, 43, 64, 86) + self.choice(
            ["", "", "", "="]
        )

    def digest(self) -> str:
        hex_str = self.run(_HEX, 16, 24, 32, 40, 64)
        return self.choice(
            [
                hex_str,
                hex_str,
                hex_str.upper(),
                "-".join(self.run(_HEX, size) for size in (8, 4, 4, 4, 12)),
            ]
        )

    def branded(self) -> str:
        prefixed_token = self.choice(_TOKEN_PREFIXES) + self.run(
            _ALPHANUMERIC, 20, 24, 36, 48
        )
        jwt = ".".join(
            prefix + self.run(_ALPHANUMERIC, 20, 33, 43)
            for prefix in ("eyJ", "eyJ", "")
        )
        aws_access_key = self.choice(["AKIA", "ASIA"]) + self.run(
            ascii_uppercase + digits, 16
        )
        return self.choices([prefixed_token, jwt, aws_access_key], [6, 1, 1])[0]

    def password(self) -> str:
        word_password = (
            self.word().capitalize()
            + self.run(digits, 1, 2, 3, 4)
            + self.run("!#$%&*?", 0, 1)
        )
        random_password = self.run(
            _ALPHANUMERIC + self.choice([digits, "!#$%&*"]), *range(8, 17)
        )
        return self.choice(
            [word_password, word_password.lower(), random_password, random_password]
        )

    def placeholder(self) -> str:
        name = self.choice(_SECRET_NAMES)
        return self.choice(_PLACEHOLDERS).format(self.choice([name, name.upper()]))

    def identifier(self) -> str:
        words = [
            *self.choices(_WORDS, k=self.randint(3, 6)),
            self.run(digits, 1, 2, 4, 8),
        ]
        joined = self.choice("_-/").join(words)
        return self.choice(
            [joined, joined.upper(), "".join(map(str.capitalize, words))]
        )
