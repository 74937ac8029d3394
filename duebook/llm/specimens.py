"""Synthetic labelled credentials to bootstrap format inference, since many corpora have too few examples.

Real keys cannot ship with a library, so these are generated from random characters. None of them is valid.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.frames import constant_table

# Templates for publicly documented access token formats. ``{alphabet:n}`` expands to n characters of that alphabet.
TOKEN_TEMPLATES = {
    "aws-session": "ASIA{base32:16}",
    "github-app": "ghs_{base62:36}",
    "github-oauth": "gho_{base62:36}",
    "github-personal": "ghp_{base62:36}",
    "gitlab": "glpat-{base64url:20}",
    "google": "AIza{base64url:35}",
    "hugging-face": "hf_{letters:34}",
    "npm": "npm_{base62:36}",
    "sendgrid": "SG.{base64url:22}.{base64url:43}",
    "slack-bot": "xoxb-{digits:12}-{digits:13}-{base62:24}",
    "stripe": "sk_live_{base62:24}",
}
_FIELD_PATTERN = re.compile(r"\{(\w+):(\d+)\}")
_ALPHABETS = {
    "digits": string.digits,
    "letters": string.ascii_letters,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64url": string.ascii_letters + string.digits + "-_",
}


def generate_synthetic_credentials(
    spark: SparkSession, examples_per_format: int = 120, seed: int = 0
) -> DataFrame:
    """Generate random tokens for each of the ``TOKEN_TEMPLATES``, as ``format`` and ``value`` columns."""
    rng = random.Random(seed)

    def fill_field(field: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[field[1]], k=int(field[2])))

    rows = [
        (name, _FIELD_PATTERN.sub(fill_field, template))
        for name, template in TOKEN_TEMPLATES.items()
        for _ in range(examples_per_format)
    ]
    return constant_table(spark, rows, "format string, value string")
