"""Detects credentials in text, using a trigram index to run each rule only on candidate texts.

The index is partition-local: each task builds an inverted index of the texts it reads, so there is no shuffle and
frequent trigrams do not become hot keys.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.llm.batches import Columns, add_text_kernel_columns
from marketloom.llm.spans import SPANS_TYPE
from marketloom.llm.trigrams import REGEX_FLAGS, TrigramIndex, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A Python regex rule. A match is valid if capture group ``value_group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield the valid leftmost non-overlapping matches. A match that is too short still consumes its text."""
        for match in re.finditer(self.pattern, text, REGEX_FLAGS):
            if (
                match.end(self.value_group) - match.start(self.value_group)
                >= self.min_length
            ):
                yield self.kind, *match.span()


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        value_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("bearer_token", r"(?i)\bbearer [a-z0-9._~+/-]{20,}=*"),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("json_web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]+-----)?",
    ),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``spans`` with the secrets in each full text, sorted by start offset and then by rule order.

    A rule with no required trigram runs on every text. Spans from different rules may overlap. Null or empty text has
    no spans, and duplicate rows get identical results. Use ``spans.redact`` to mask the secrets.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index = TrigramIndex(queries)

    def kernel(texts: list[str]) -> Columns:
        postings = index.postings(texts)
        spans_by_row = [[] for _ in texts]
        for rule, query in zip(rules, queries, strict=True):
            for row in postings.candidates(query):
                spans_by_row[row] += rule.spans(texts[row])
        return [[sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]]

    return add_text_kernel_columns(documents, text_col, kernel, f"spans {SPANS_TYPE}")
