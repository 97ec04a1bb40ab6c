"""URL filtering: explicit allow/block rules first, then weighted keyword matching."""

import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import with_arrow_columns, text_or_empty, temp_column_name

ALLOW, BLOCK = "allow", "block"

# Terms that rarely appear in the URL of a useful page: adult content, pharmacy spam and pirated software.
STRICT_TERMS = frozenset(
    "camgirl camgirls hentai milf porn porno xxx cialis levitra viagra keygen warez".split()
)
# Terms that are harmless alone, weighted by how strongly they suggest adult content, gambling, scams or spam.
_SOFT_TERMS_BY_WEIGHT = {
    1.5: "adult casino casinos escort escorts jackpot nude nudes payday pills sex spam",
    1.0: "ads bet bets betting crack dating gambling loans lottery pharmacy poker replica roulette slots torrent track",
    0.5: "bonus buy cams cash cheap click deals discount farm free girls hot prize promo win x",
}
SOFT_TERMS = {
    term: weight
    for weight, terms in _SOFT_TERMS_BY_WEIGHT.items()
    for term in terms.split()
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a lowercase host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"A rule needs a host and the verdict {ALLOW} or {BLOCK}.")

    @property
    def name(self) -> str:
        """The host and path, concatenated."""
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Keywords and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a
    total weight of at least ``min_soft_weight``.
    """

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def judge(self, urls: pa.Array) -> tuple[list, ...]:
        """Return the strict matches, soft matches, total soft weight and verdict for each URL."""
        matches = [self._terms_in(url) for url in urls.to_pylist()]
        strict = [[term for term in terms if term in self.strict] for terms in matches]
        soft = [[term for term in terms if term in self.soft] for terms in matches]
        weights = [sum(self.soft[term] for term in terms) for terms in soft]
        verdicts = [
            (
                BLOCK
                if strict_hits
                or (
                    len(soft_hits) >= self.min_soft_terms
                    and weight >= self.min_soft_weight
                )
                else ALLOW
            )
            for strict_hits, soft_hits, weight in zip(strict, soft, weights)
        ]
        return strict, soft, weights, verdicts

    def _terms_in(self, url: str) -> list[str]:
        """Return the distinct matching terms with no adjacent letter, so "essex" does not match "sex"."""
        text = f" {unquote(url).lower()} "
        hits = self._automaton.iter(text) if len(self._automaton) else ()
        return sorted(
            {
                term
                for end, (term, size) in hits
                if not (text[end - size].isalpha() or text[end + 1].isalpha())
            }
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term.lower(), (term, len(term.lower())))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL, adding ``host``, ``path``, the matching ``rule`` (if any) and a ``verdict``.

    A matching rule takes precedence over the vocabulary, which searches the full percent-decoded URL and adds
    ``strict_terms``, ``soft_terms`` and ``soft_weight``. The longest matching rule applies, with ties broken by
    the longer host, then block over allow. A URL that is null, empty or missing ``://`` has an empty host and
    path and matches no rule. URLs are never truncated. Rows are classified independently, so duplicates get the
    same verdict and empty input gives empty output. Existing columns with these names are overwritten.
    """
    url = text_or_empty(url_col)
    match_col = temp_column_name()
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    output_schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double, verdict string"
    return (
        with_arrow_columns(
            pages, (vocabulary or Vocabulary()).judge, output_schema, url
        )
        .withColumns({"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2)})
        .withColumn(match_col, _best_matching_rule(rules))
        .withColumns(
            {
                "rule": F.col(match_col)["name"],
                "verdict": F.coalesce(F.col(match_col)["verdict"], "verdict"),
            }
        )
        .drop(match_col)
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    return F.coalesce(
        *map(match_rule, ranked),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
