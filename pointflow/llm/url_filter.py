"""Judge URLs by host and path rules and by patterns.

Every rule is a regular expression with the literal tokens that a matching URL must hold.
A rule is indexed by the one of its tokens that is rarest among the URLs at hand, so a
URL's own tokens fetch the few rules that can match it, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointflow.llm.common import without

TOKENS = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in ``host + path``, lower-cased; ``name`` is null for a pattern without a name.

    ``tokens`` are maximal runs of a-z and 0-9 that any match holds as a whole token.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule like ``example.com/de/``: its host with all subdomains, and paths that start with its path."""
    host, slash, path = site.partition("/")
    # The path's last token may go on in the URL unless something ends it.
    tokens = TOKENS.findall(host.lower()) + re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    return UrlRule(rf"(?s)\A(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tuple(t.lower() for t in tokens), verdict, site)


SITES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"), site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))

#: Words that name unwanted kinds of site when they stand in a host.
UNWANTED = (
    ("ads", "track"), ("adult",), ("porn",), ("xxx",), ("casino",), ("bets",), ("betting",), ("poker",),
    ("pills",), ("viagra",), ("spam",), ("warez",), ("torrent",), ("malware",), ("phishing",),
)
PATTERNS = tuple(UrlRule(rf"\A[^/]*\b{r'\W'.join(words)}\b", words, "block") for words in UNWANTED)


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """``host, path`` of a URL; both empty for a null or a text without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """In how many URLs (with ``host`` and ``path``) each token of the rules stands; at most one count for each."""
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    found = urls.select(F.explode(F.array_intersect(tokens, F.array(*[F.lit(t) for t in wanted]))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def filter_urls(pages: DataFrame, sites: tuple[UrlRule, ...] = SITES, patterns: tuple[UrlRule, ...] = PATTERNS, default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added.

    The longest site rule that fits gives ``rule`` and ``verdict``. Without one, ``rule``
    is null and the verdict is that of the first pattern that matches, or ``default``. A
    null url, or one without ``://``, has an empty host and path and gets ``default``.
    Every row is judged, repeated ones too. An input column named like an added one is
    replaced.
    """
    host, path = url_parts()
    parts = without(pages, "host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = (*sorted(sites, key=lambda r: -len(r.name or "")), *patterns)
    counts = token_counts(parts, rules)
    index, always = defaultdict(list), []
    for number, rule in enumerate(rules):
        if rule.tokens:
            index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(number)
        else:
            always.append(number)
    out = parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("")}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern) for r in rules]
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                found = {n for token in set(TOKENS.findall((host + path).lower())) for n in index.get(token, ())}
                fits = (rules[n] for n in sorted(found.union(always)) if compiled[n].search(host + path))
                rule = next(fits, None)
                names.append(rule and rule.name)
                verdicts.append(rule.verdict if rule else default)
            made = {"rule": pa.array(names, pa.string()), "verdict": pa.array(verdicts, pa.string())}
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in out.names], out.names)

    return parts.mapInArrow(judge, out)
