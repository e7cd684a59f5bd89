"""Synthetic training examples for the secret scanner, covering formats that a corpus may lack.

All values are randomly generated; none is or ever was a real credential.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

from bookgauge.llm.char_network import Snippet

HEX = "0123456789abcdef"
ALPHANUMERIC = ascii_letters + digits

# Publicly documented access token prefixes, and common token alphabets.
TOKEN_PREFIXES = (
    "ghp_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "hf_",
    "eyJ",
)
TOKEN_ALPHABETS = (
    ALPHANUMERIC,
    ALPHANUMERIC + "+/",
    ALPHANUMERIC + "_-",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
)

# Keywords that precede a credential, and keywords that precede a non-secret identifier.
SECRET_NAMES = (
    "password",
    "pwd",
    "secret",
    "token",
    "api key",
    "access_key",
    "auth",
    "Bearer",
)
NON_SECRET_NAMES = (
    "id",
    "commit",
    "version",
    "order",
    "ref",
    "file",
    "request_id",
    "build",
    "isbn",
)
SEPARATORS = (" ", ": ", "=", " = ", ' = "', '": "', "='", " is ")

# URL schemes that can embed credentials, and credential placeholders found in code and forms.
SCHEMES = ("https", "http", "ftp", "postgres", "mysql", "redis", "amqp", "mongodb")
PLACEHOLDER_VALUES = (
    "None",
    "null",
    "true",
    "false",
    "str",
    "string",
    "required",
    "optional",
    "...",
)
LEET_SUBSTITUTIONS = str.maketrans("aeios", "@3!0$")

# Syllable components for generating pseudowords.
SYLLABLE_ONSETS = (
    "",
    *"b c d f g h j k l m n p qu r s t v w x y z ch th st sch tr pl".split(),
)
SYLLABLE_RIMES = tuple(
    "a e i o u er en an in on ou ie ing ent ach es or at ly tion".split()
)


def invented_findings(count: int, seed: int = 0) -> list[tuple[Snippet, bool]]:
    """Generate `count` synthetic `(snippet, is_secret)` examples, about half of them secrets."""
    rng = Random(seed)
    findings = []
    for _ in range(count):
        is_secret = rng.random() < 0.5
        if rng.random() < 0.25:
            value = _generate_ambiguous_value(rng)
            keywords = SECRET_NAMES if is_secret else NON_SECRET_NAMES
            has_keyword = is_secret or rng.random() < 0.5
        else:
            value = _generate_token(rng) if is_secret else _generate_identifier(rng)
            keywords = SECRET_NAMES if is_secret else NON_SECRET_NAMES
            has_keyword = rng.random() < 0.3
        keyword = rng.choice((str, str, str.upper, str.capitalize))(
            rng.choice(keywords)
        )
        prefix = (
            keyword + rng.choice(SEPARATORS)
            if has_keyword
            else _generate_punctuation(rng)
        )
        suffix = (
            prefix[-1] if prefix.endswith(("'", '"')) else _generate_punctuation(rng)
        )
        snippet = Snippet(
            _generate_prose(rng) + prefix, value, f"{suffix} {_generate_prose(rng)}"
        )
        findings.append((snippet, is_secret))
    return findings


def invented_logins(count: int, seed: int = 0) -> list[tuple[Snippet, bool]]:
    """Like `invented_findings`, but for values after a credential keyword or in a URL."""
    rng = Random(seed)
    labels = [rng.random() < 0.5 for _ in range(count)]
    return [
        (_generate_login_snippet(rng, is_secret), is_secret) for is_secret in labels
    ]


def _generate_login_snippet(rng: Random, is_secret: bool) -> Snippet:
    """Generate a snippet with a password or placeholder after a credential keyword or in a URL."""
    value = _generate_password(rng) if is_secret else _generate_placeholder(rng)
    if rng.random() < 0.25:
        prefix = f"{rng.choice(SCHEMES)}://{_word(rng)}:"
        suffix = f"@{_word(rng)}.test"
        if is_secret:
            value = rng.choice(
                (value, value, _generate_ambiguous_value(rng), _word(rng) + _word(rng))
            )
    else:
        keyword = rng.choice((str, str, str.upper, str.capitalize))(
            rng.choice(SECRET_NAMES)
        )
        prefix = keyword + rng.choice(SEPARATORS)
        suffix = prefix[-1] if prefix.endswith(("'", '"')) else ""
        if is_secret and suffix and rng.random() < 0.2:
            value = " ".join([_word(rng), _word(rng), rng.choice((value, _word(rng)))])
    return Snippet(
        _generate_prose(rng) + prefix, value, f"{suffix} {_generate_prose(rng)}"
    )


def _generate_password(rng: Random) -> str:
    """Generate a human-style password, often short and possibly with special characters."""
    word = rng.choice((str, str.capitalize))(_word(rng) + _word(rng))
    number, symbol = _random_string(rng, digits, rng.randint(1, 4)), rng.choice(
        "!@#$%^&*?"
    )
    variants = (
        word[:6]
        + number
        + _random_string(rng, ascii_lowercase + digits, rng.randint(0, 3)),
        word + rng.choice((number + symbol, symbol + number)),
        word.translate(LEET_SUBSTITUTIONS) + number + rng.choice(("", symbol)),
        _random_string(rng, ALPHANUMERIC + "!@#$%^&*?~()", rng.randint(6, 20)),
    )
    return rng.choice(variants)


def _generate_placeholder(rng: Random) -> str:
    """Generate a credential placeholder: a variable, mask, type name, function call or number."""
    name = rng.choice((str, str.upper))(f"{_word(rng)}_{_word(rng)}")
    variants = (
        rng.choice(("${{{}}}", "${}", "<{}>", "{{{{{}}}}}", "[{}]")).format(name),
        rng.choice(("[SECRET]", "%s", "*" * rng.randint(3, 12))),
        rng.choice(PLACEHOLDER_VALUES),
        f"{_word(rng)[:7]}()",
        _random_string(rng, digits, rng.randint(1, 3))
        + rng.choice(("", ".", ",", ")")),
    )
    return rng.choice(variants)


def _generate_token(rng: Random) -> str:
    """Generate an access token, which counts as a secret in any context."""
    prefix = rng.choice(TOKEN_PREFIXES) if rng.random() < 0.4 else ""
    body = _random_string(
        rng, rng.choice(TOKEN_ALPHABETS), rng.choice((20, 24, 32, 36, 40, 64))
    )
    return prefix + body + rng.choice(("", "", "", "", "=", "=="))


def _generate_ambiguous_value(rng: Random) -> str:
    """Generate a value that may or may not be a secret, depending on its context."""
    if rng.random() < 0.4:
        return "-".join(_random_string(rng, HEX, length) for length in (8, 4, 4, 4, 12))
    if rng.random() < 0.6:
        return _random_string(rng, HEX, rng.randint(10, 20))
    return (
        _word(rng).capitalize()
        + _word(rng)
        + _random_string(rng, digits, rng.randint(1, 4))
    )


def _generate_identifier(rng: Random) -> str:
    """Generate a non-secret name, path, hostname, version, timestamp or reference number."""
    words = [_word(rng) for _ in range(rng.randint(2, 4))]
    number = _random_string(rng, digits, rng.randint(1, 4))
    code = _random_string(rng, ascii_uppercase, 2)
    digit_pairs = [_random_string(rng, digits, 2) for _ in range(4)]
    variants = (
        words[0] + "".join(map(str.capitalize, words[1:])),
        "".join(map(str.capitalize, words)) + rng.choice(("", number)),
        rng.choice("_-./").join([*words, number]),
        rng.choice("_-.").join([*words, number]).upper(),
        f"/{'/'.join(words)}{number}.{rng.choice(('html', 'png', 'txt'))}",
        f"{words[0]}{number}.{words[1]}.{rng.choice(('com', 'org', 'net'))}",
        f"{words[0]}.{number}",
        f"{words[0]}-v{number}.{digit_pairs[0]}.{digit_pairs[1]}-rc{number[0]}",
        "20{}-{}-{}T{}".format(*digit_pairs),
        code + rng.choice(("", "-")) + _random_string(rng, digits, rng.randint(8, 20)),
    )
    return rng.choice(variants)


def _generate_punctuation(rng: Random) -> str:
    """Generate optional punctuation noise that is independent of the label."""
    return rng.choice(punctuation) * rng.choice((0, 0, 0, 1, 1, 3))


def _generate_prose(rng: Random) -> str:
    words = (
        _word(rng) + rng.choice(("", "", "", "é", _generate_punctuation(rng)))
        for _ in range(5)
    )
    text = "".join(
        word + rng.choice((" ", " ", " ", ", ", ". ", ".\n")) for word in words
    )
    return rng.choice((str, str, str, str.title, str.upper))(text)


def _word(rng: Random) -> str:
    syllables = range(rng.randint(1, 3))
    return "".join(
        rng.choice(SYLLABLE_ONSETS) + rng.choice(SYLLABLE_RIMES) for _ in syllables
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
