"""Synthetic labelled findings for bootstrapping a secret scanner before reviewed scan results are available.

All values are generated from hashes: credentials in common formats and contexts, and non-secrets that resemble them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_add,
    expr,
    get,
    initcap,
    inline,
    lit,
    replace,
    reverse,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    when,
)

from panelcast.llm.secret_scan import DICTIONARY

# Text that precedes a credential, a password, a digest, any other assigned value, and a word in prose.
_CREDENTIAL_PREFIXES = (
    'token = "',
    "api_key=",
    '"secret": "',
    "Authorization: Bearer ",
    "export ACCESS_TOKEN=",
    "client_secret: ",
    "my key is ",
    "private_key = '",
    "--token ",
    "do not commit token: ",
)
_PASSWORD_PREFIXES = ('password = "', "passwd: ", "DB_PASSWORD=", '"pwd": "')
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5=",
    '"etag": "',
    "request_id=",
    "at revision ",
    "hash is ",
)
_OTHER_PREFIXES = (
    'name = "',
    "class: ",
    "path=",
    '"type": "',
    "Note: ",
    "version: ",
    "see: ",
)
_PROSE_PREFIXES = (
    "",
    "and then the ",
    "as shown in ",
    "it was (",
    "de la ",
    "und die ",
    "| ",
)
_SUFFIXES = ("", '"', "'", '",', " and so on", ". The next", " for the", " | ")
_PLACEHOLDER_SUFFIXES = ('" # example', " (dummy value)", " is a placeholder")
_GENERIC_PATHS = (
    "",
    "",
    "web",
    "forum/posts",
    "src/main.py",
    "config/settings.yaml",
    ".env",
    "deploy/run.sh",
)
_SAMPLE_PATHS = (
    "tests/test_client.py",
    "docs/setup.md",
    "examples/demo.js",
    "package.lock",
)
_PLACEHOLDERS = (
    "your_token_here",
    "xxxxxxxxxxxxxxxxxxxx",
    "changeme",
    "INSERT-API-KEY-HERE",
    "${SECRET_VALUE}",
)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_category: int = 600
) -> DataFrame:
    """Generate labelled findings in about twenty categories, with the schema that `train_secret_scanner` expects."""
    digest = sha2(col("id").cast("string"), 512)
    base64 = F.base64(unhex(substring(digest, 1, 112)))
    hexadecimal = _random_uppercase(substring(digest, 1, 8 * _random_int("size", 4, 8)))
    alphanumeric = substring(
        translate(base64, "+/", ""), 1, _random_int("size", 20, 48)
    )
    encoded = concat(
        substring(base64, 1, _random_int("size", 30, 70)),
        _random_choice("pad", ("", "=", "==")),
    )
    prefixed = concat(
        _random_choice("prefix", ("key_", "tok_live_", "pat-", "sk-")), alphanumeric
    )
    password = concat(
        substring(base64, 1, _random_int("size", 7, 14)),
        _random_choice("sign", "!#$%7"),
        _random_int("end", 0, 99),
    )
    uuid = concat_ws(
        "-",
        *(
            substring(digest, 1 + 12 * n, size)
            for n, size in enumerate((8, 4, 4, 4, 12))
        ),
    )
    digits = substring(translate(digest, "abcdef", ""), 1, _random_int("size", 16, 22))
    date = date_add(lit("1990-01-01").cast("date"), _random_int("day", 0, 15_000)).cast(
        "string"
    )

    words = [_random_choice(f"word{i}", DICTIONARY) for i in range(4)]
    camel_case = concat(words[0], *map(initcap, words[1:]))
    delimited = _random_uppercase(
        replace(concat_ws(" ", *words), lit(" "), _random_choice("joint", "_-/"))
    )
    onsets = (
        "",
        "b",
        "ch",
        "d",
        "f",
        "g",
        "h",
        "k",
        "l",
        "m",
        "n",
        "nd",
        "p",
        "r",
        "s",
        "sch",
        "st",
        "t",
        "th",
        "w",
    )
    syllables = [
        concat(
            _random_choice(f"onset{i}", onsets), _random_choice(f"vowel{i}", "aeeiou")
        )
        for i in range(16)
    ]
    long_word = _random_uppercase(
        substring(concat(*syllables), 1, _random_int("size", 8, 32))
    )

    generic_prefixes = _PROSE_PREFIXES + _OTHER_PREFIXES
    categories = [
        *(
            _build_finding(True, value, _CREDENTIAL_PREFIXES)
            for value in (hexadecimal, alphanumeric, encoded, uuid)
        ),
        _build_finding(
            True,
            reverse(hexadecimal),
            _CREDENTIAL_PREFIXES,
            paths=_GENERIC_PATHS + _SAMPLE_PATHS,
        ),
        _build_finding(True, prefixed, _CREDENTIAL_PREFIXES + generic_prefixes),
        _build_finding(True, _random_uppercase(alphanumeric), generic_prefixes),
        _build_finding(True, alphanumeric, _CREDENTIAL_PREFIXES, _PLACEHOLDER_SUFFIXES),
        _build_finding(True, password, _PASSWORD_PREFIXES),
        *(
            _build_finding(False, value, _DIGEST_PREFIXES + generic_prefixes)
            for value in (hexadecimal, uuid, digits, date)
        ),
        *(
            _build_finding(False, value, _CREDENTIAL_PREFIXES + generic_prefixes)
            for value in (camel_case, delimited, long_word)
        ),
        _build_finding(False, initcap(long_word), generic_prefixes),
        _build_finding(
            False, encoded, _DIGEST_PREFIXES, paths=_GENERIC_PATHS + _SAMPLE_PATHS
        ),
        _build_finding(
            False,
            _random_choice("stand-in", _PLACEHOLDERS),
            _CREDENTIAL_PREFIXES + _PASSWORD_PREFIXES,
        ),
        _build_finding(
            False,
            alphanumeric,
            _CREDENTIAL_PREFIXES,
            _PLACEHOLDER_SUFFIXES,
            _SAMPLE_PATHS,
        ),
    ]
    return spark.range(0, rows_per_category, numPartitions=1).select(
        inline(array(*categories))
    )


def _build_finding(
    is_secret: bool,
    value: Column,
    prefixes: Sequence[str],
    suffixes: Sequence[str] = _SUFFIXES,
    paths: Sequence[str] = _GENERIC_PATHS,
) -> Column:
    context = {"before": prefixes, "after": suffixes, "path": paths}
    context_fields = (
        _random_choice(name, options).alias(name) for name, options in context.items()
    )
    return struct(
        value.alias("value"), *context_fields, lit(is_secret).alias("is_secret")
    )


def _random_int(salt: str, min_value: int, max_value: int) -> Column:
    return expr(f"{min_value} + pmod(hash(id, '{salt}'), {max_value - min_value + 1})")


def _random_choice(salt: str, options: Sequence[str]) -> Column:
    options_array = split(lit("\n".join(options)), "\n")
    return get(options_array, _random_int(salt, 0, len(options) - 1))


def _random_uppercase(value: Column) -> Column:
    return when(_random_int("case", 0, 3) == 0, upper(value)).otherwise(value)
