"""Synthetic labelled findings for training the secret scanner when no labelled data is available.

All values are randomly generated. None of them is, or ever was, a real credential.
"""

import random
import string
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from themeloom.llm.frames import literal_table
from themeloom.llm.secret_scan import DICTIONARY, LABELLED_FINDINGS_SCHEMA

Sampler = Callable[[random.Random], str]

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"

CREDENTIAL_NAMES = (
    "access_key",
    "access_token",
    "api_key",
    "apiKey",
    "auth_token",
    "client_secret",
    "db_pass",
    "DB_PASSWORD",
    "passwd",
    "password",
    "private_key",
    "pwd",
    "secret",
    "SECRET_KEY",
    "token",
)
DIGEST_NAMES = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "integrity",
    "md5",
    "request_id",
    "revision",
    "sha1",
    "sha256",
    "trace_id",
    "uuid",
)
OTHER_NAMES = (
    "card",
    "class",
    "color",
    "file",
    "host",
    "Note",
    "order",
    "title",
    "user",
)
ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{}={}",
    "'{}' => '{}',",
    "<{0}>{1}</{0}>",
)
PATHS = (
    None,
    "crawl",
    "web7",
    "forum/thread/12",
    "src/app.py",
    "README.md",
    "docs/setup.md",
    ".env",
    "config/production.yml",
    "deploy/settings.json",
)
SAMPLE_PATHS = (
    "tests/test_login.py",
    "spec/fixtures/users.yml",
    "examples/demo.py",
    "yarn.lock",
)


def _string_sampler(
    alphabet: str, *lengths: int, prefixes: tuple[str, ...] = ("",)
) -> Sampler:
    return lambda rng: rng.choice(prefixes) + "".join(
        rng.choices(alphabet, k=rng.choice(lengths))
    )


def _any_of(*samplers: Sampler) -> Sampler:
    return lambda rng: rng.choice(samplers)(rng)


def _random_word(rng: random.Random, min_length: int) -> str:
    """Generate a pronounceable pseudo-word that resembles natural language."""
    onsets = "b ch d g h l m n qu r s sch sh st t th v w z".split()
    nuclei = "a ai au e e e ea ei i ie io o ou u".split()
    codas = "n nd ng nt r s t".split()
    word = ""
    while len(word) < min_length:
        word += (
            rng.choice([*onsets, "", ""])
            + rng.choice(nuclei)
            + rng.choice([*codas, "", ""])
        )
    return word


def _random_long_word(rng: random.Random) -> str:
    apply_case = rng.choice([str.lower, str.title, str.upper])
    return apply_case(_random_word(rng, rng.choice([6, 10, 20, 20, 26])))


def _random_identifier(rng: random.Random) -> str:
    apply_case = rng.choice([str.lower, str.title, str.upper])
    words = map(apply_case, rng.choices(DICTIONARY, k=rng.randint(2, 6)))
    return rng.choice(["", "_", "-", "/"]).join(words) + rng.choice(
        ["", "", "2", "_v1", "-2024"]
    )


def _random_secret_reference(rng: random.Random) -> str:
    """Generate a code or template reference to a secret stored elsewhere."""
    name = ".".join(
        [*rng.choices(DICTIONARY, k=rng.randint(1, 2)), rng.choice(CREDENTIAL_NAMES)]
    )
    templates = ("%s", "self.%s", "${%s}", "{{%s}}", "<%s>", "%s.pem", "%s@example.com")
    return rng.choice(
        [
            *(template % name for template in templates),
            "os.environ.get",
            "process.env.KEY",
        ]
    )


def _random_placeholder(rng: random.Random) -> str:
    filler = rng.choice("xX0*") * rng.choice([8, 16, 36])
    name = rng.choice(CREDENTIAL_NAMES)
    placeholders = (
        filler,
        "AKIA" + filler,
        "ghp_" + filler,
        f"your_{name}_here",
        f"${name.upper()}",
    )
    return rng.choice(
        [
            *placeholders,
            "changeme",
            "example",
            "required",
            "1234567890",
            "abcdefgh12345678",
        ]
    )


def _random_email_local_part(rng: random.Random) -> str:
    return f"{_random_word(rng, 3)}.{_random_word(rng, 5)}{rng.choice(['', '', rng.randint(1, 99)])}"


def _random_uuid(rng: random.Random) -> str:
    return str(uuid.UUID(int=rng.getrandbits(128), version=4))


def _random_jwt(rng: random.Random) -> str:
    sample_segment = _string_sampler(BASE62 + "-_", 33, 43, 90)
    return f"eyJ{sample_segment(rng)}.eyJ{sample_segment(rng)}.{sample_segment(rng)}"


def _random_private_key(rng: random.Random) -> str:
    pem_label = rng.choice(
        ["{}", "RSA {}", "EC {}", "OPENSSH {}", "PGP {} BLOCK"]
    ).format("PRIVATE KEY")
    cipher_headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-256-CBC,{_string_sampler(HEX, 32)(rng).upper()}",
        "",
    ]
    comment = " ".join(
        ["Comment:", *(_random_word(rng, 3) for _ in range(rng.choice([2, 20, 150])))]
    )
    lines = [
        f"-----BEGIN {pem_label}-----",
        *rng.choice([[], [], cipher_headers, [comment], [comment]]),
    ]
    lines += [_string_sampler(BASE64, 64)(rng) for _ in range(rng.randint(1, 6))]
    if rng.random() < 0.8:
        lines.append(f"-----END {pem_label}-----")
    return rng.choice(["\n", "\n", "\\n"]).join(lines)


def _random_dotted_key(rng: random.Random) -> str:
    return ".".join(
        _string_sampler(BASE62, *lengths)(rng)
        for lengths in ((2, 4, 24), (6, 22), (27, 43))
    )


def _random_webhook_token(rng: random.Random) -> str:
    sample_id = _string_sampler(string.ascii_uppercase + string.digits, 8, 10)
    prefix = rng.choice(
        [f"T{sample_id(rng)}/B{sample_id(rng)}/", f"{rng.getrandbits(60)}/", ""]
    )
    return prefix + rng.choice(
        [_string_sampler(BASE62, 24, 32, 68), _string_sampler(HEX, 32)]
    )(rng)


def _random_weak_password(rng: random.Random) -> str:
    """Generate a word-plus-number password: a secret in config files, but a dummy value in tests."""
    return _random_word(rng, 6).title() + str(rng.randint(10, 9999)) + rng.choice("!#$")


def _prose_context(_: random.Random) -> str:
    return "{}"


def _assignment_sampler(names: tuple[str, ...]) -> Sampler:
    return lambda rng: rng.choice(ASSIGNMENT_TEMPLATES).format(rng.choice(names), "{}")


def _template_sampler(*templates: str) -> Sampler:
    return lambda rng: rng.choice(templates)


_VENDOR_KEY = _any_of(
    _string_sampler(BASE32, 16, prefixes=("AKIA", "ASIA")),
    _string_sampler(string.ascii_uppercase, 16, prefixes=("AKIA", "ASIA")),
    _string_sampler(
        BASE62,
        24,
        36,
        48,
        prefixes=("ghp_", "gho_", "glpat-", "hf_", "sk-", "sk_live_"),
    ),
    _string_sampler(BASE62 + "-_", 35, 46, prefixes=("AIza", "xoxb-", "xoxp-")),
    _random_jwt,
    _random_private_key,
)
_DIGEST = _any_of(
    _string_sampler(HEX, 12, 16, 18, 20, 24, 32, 40, 64),
    _string_sampler(HEX, 32, 40, 64),
    _random_uuid,
)
_RANDOM_TOKEN = _any_of(
    _string_sampler(BASE62, 16, 20, 24, 32, 48),
    _string_sampler(BASE64, 40, 43, 86),
    _random_dotted_key,
)
_PASSWORD = _string_sampler(BASE62 + "!#$%&(*.?@", 8, 10, 12, 16, 20)
_NUMBER = _string_sampler(string.digits, 8, 10, 13, 16, 16, 19)
_NON_SECRET = _any_of(_random_long_word, _random_long_word, _random_identifier, _NUMBER)
_CREDENTIAL_CONTEXT = _assignment_sampler(CREDENTIAL_NAMES)
_DIGEST_CONTEXT = _any_of(
    _assignment_sampler(DIGEST_NAMES),
    _template_sampler(*(f"{n} {{}}" for n in DIGEST_NAMES)),
)
_CONNECTION_URL_CONTEXT = _template_sampler(
    "postgres://admin:{}@db", "redis://:{}@cache:6379", "ftp://anna:{}@host/in"
)
_WEBHOOK_CONTEXT = _template_sampler(
    "https://hooks.chat.com/services/{}", '"https://chat.com/api/webhooks/{}"'
)
_ALL_PATHS = PATHS + SAMPLE_PATHS

# Each spec is (sampling weight, is_secret, value sampler, context sampler, paths).
# The path only affects the label of weak passwords; a random credential is a secret in any path.
_EXAMPLE_SPECS = (
    (
        4,
        True,
        _VENDOR_KEY,
        _any_of(_prose_context, _prose_context, _CREDENTIAL_CONTEXT),
        _ALL_PATHS,
    ),
    (
        5,
        True,
        _any_of(_DIGEST, _DIGEST, _RANDOM_TOKEN),
        _CREDENTIAL_CONTEXT,
        _ALL_PATHS,
    ),
    (
        2,
        True,
        _PASSWORD,
        _any_of(_CREDENTIAL_CONTEXT, _CONNECTION_URL_CONTEXT),
        _ALL_PATHS,
    ),
    (
        1,
        True,
        _any_of(_DIGEST, _RANDOM_TOKEN),
        _template_sampler("Bearer {}", "the password is {}"),
        _ALL_PATHS,
    ),
    (1, True, _random_webhook_token, _WEBHOOK_CONTEXT, _ALL_PATHS),
    (0.5, True, _random_weak_password, _CREDENTIAL_CONTEXT, PATHS),
    (0.5, False, _random_weak_password, _CREDENTIAL_CONTEXT, SAMPLE_PATHS),
    (3, False, _NON_SECRET, _prose_context, _ALL_PATHS),
    (1, False, _NON_SECRET, _assignment_sampler(OTHER_NAMES), _ALL_PATHS),
    (
        1,
        False,
        _DIGEST,
        _any_of(_prose_context, _assignment_sampler(OTHER_NAMES)),
        _ALL_PATHS,
    ),
    (2, False, _any_of(_DIGEST, _RANDOM_TOKEN), _DIGEST_CONTEXT, _ALL_PATHS),
    (
        2,
        False,
        _any_of(_random_placeholder, _random_identifier, _random_long_word),
        _CREDENTIAL_CONTEXT,
        _ALL_PATHS,
    ),
    (1, False, _random_secret_reference, _CREDENTIAL_CONTEXT, _ALL_PATHS),
    (
        0.5,
        False,
        _any_of(_random_placeholder, _random_identifier),
        _WEBHOOK_CONTEXT,
        _ALL_PATHS,
    ),
    (
        0.5,
        False,
        _random_email_local_part,
        _template_sampler("mailto:{}@example.com"),
        _ALL_PATHS,
    ),
)


def generate_example_findings(
    count: int, seed: int
) -> Iterator[tuple[str, str, str, str | None, bool]]:
    """Yield labelled rows of synthetic credentials and common false positives."""
    rng = random.Random(seed)

    def sample_words() -> list[str]:
        return [_random_word(rng, rng.randint(1, 6)) for _ in range(rng.randint(0, 4))]

    for _, is_secret, sample_value, sample_context, paths in rng.choices(
        _EXAMPLE_SPECS, [spec[0] for spec in _EXAMPLE_SPECS], k=count
    ):
        prefix, suffix = sample_context(rng).split("{}")
        texts = (
            " ".join([*sample_words(), prefix]),
            sample_value(rng),
            " ".join([suffix, *sample_words()]),
        )
        use_uppercase = rng.random() < 0.1 and set(texts[1]) <= set(HEX)
        yield *(map(str.upper, texts) if use_uppercase else texts), rng.choice(
            paths
        ), is_secret


def create_example_findings_df(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Create a training DataFrame for ``fit_forest`` from ``generate_example_findings``."""
    return literal_table(
        spark, generate_example_findings(count, seed), LABELLED_FINDINGS_SCHEMA
    )
