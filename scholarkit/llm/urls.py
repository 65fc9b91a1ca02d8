"""URL filters: many glob rules matched at once by a bit-parallel automaton.

Every rule is a chain of states, one per literal character; ``*`` lets a state
stay for any character but ``/``, ``**`` for any character.  The chains of all
rules lie side by side in 64-bit words, so one shift and two masks per character
move all of them (Shift-And), for thousands of URLs at a time.

Rules are matched against ``.host/path``: the URL's host in lower case with a dot
before it, and its path without query and fragment.  So ``*.example.org/**`` fits
that host and all its subdomains.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str
    glob: str
    name: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and a path prefix, written like ``example.org/blog/``."""
    return Rule(verdict, f"*.{site}**", site)


# Sites listed by hand.
SITES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]
# Kinds of hosts and pages without text worth keeping, for URLs that no listed site covers.
UNWANTED = [
    Rule("block", glob)
    for glob in (
        "*spam*/**", "*cheap-pills*/**", "*viagra*/**", "*casino*/**", "*porn*/**", "*warez*/**", "*phishing*/**",
        ".ad.*/**", ".ads.*/**", "*.doubleclick.*/**",
        "**/wp-login.php", "**/wp-admin/**", "**/cgi-bin/**", "**/cart/**", "**/checkout/**",
        "**.exe", "**.zip", "**.jpg", "**.png", "**.gif", "**.mp4",
    )
]
# Characters of padded URLs held in one matrix.
MATRIX_CELLS = 1 << 22


class Automaton:
    """All globs simulated together; bit ``first + i`` says that a glob's first i characters are matched."""

    def __init__(self, globs: list[str]):
        literals, stays = [], []  # per state: the byte that leads to it; whether it stays on "/" and on other bytes
        self.firsts, self.lasts = [], []
        for glob in globs:
            self.firsts.append(len(literals))
            literals.append(None)
            stays.append((False, False))
            raw, i = glob.encode(), 0
            while i < len(raw):
                if raw[i : i + 2] == b"**":
                    stays[-1], i = (True, True), i + 2
                elif raw[i : i + 1] == b"*":
                    stays[-1], i = (stays[-1][0], True), i + 1
                else:
                    literals.append(raw[i])
                    stays.append((False, False))
                    i += 1
            self.lasts.append(len(literals) - 1)
        self.words = -(-len(literals) // 64) or 1
        # Byte 0 pads short URLs: every state stays.
        self.enter = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        self.stay[0] = ~np.uint64(0)
        for state, (byte, (slash, other)) in enumerate(zip(literals, stays, strict=True)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is not None:
                self.enter[byte, word] |= bit
            if other:
                self.stay[1:, word] |= bit
                if not slash:
                    self.stay[ord("/"), word] &= ~bit
        self.start = self._bits(self.firsts)

    def _bits(self, states: list[int]) -> np.ndarray:
        bits = np.zeros(self.words, dtype=np.uint64)
        for state in states:
            bits[state // 64] |= np.uint64(1 << state % 64)
        return bits

    def match(self, urls: list[bytes]) -> np.ndarray:
        """A row per URL and a column per glob: whether the glob fits the whole URL."""
        hits = np.zeros((len(urls), len(self.lasts)), dtype=bool)
        by_length = sorted(range(len(urls)), key=lambda i: len(urls[i]))
        while by_length:
            # Long URLs share a matrix with few others.
            rows = by_length[-max(1, MATRIX_CELLS // (len(urls[by_length[-1]]) + 1)) :]
            del by_length[-len(rows) :]
            hits[rows] = self._match([urls[i] for i in rows])
        return hits

    def _match(self, urls: list[bytes]) -> np.ndarray:
        width = max(map(len, urls))
        text = np.frombuffer(b"".join(u.ljust(width, b"\0") for u in urls), np.uint8).reshape(len(urls), width)
        state = np.tile(self.start, (len(urls), 1))
        one, top = np.uint64(1), np.uint64(63)
        for i in range(width):
            moved = state << one
            moved[:, 1:] |= state[:, :-1] >> top
            state = moved & self.enter[text[:, i]] | state & self.stay[text[:, i]]
        words = np.array([s // 64 for s in self.lasts], dtype=int)
        bits = np.array([s % 64 for s in self.lasts], dtype=np.uint64)
        return (state[:, words] >> bits & one).astype(bool)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, sites: list[Rule] | None = None, others: list[Rule] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    Of the listed sites that fit, the longest name wins.  Without one, ``rule`` is
    null and the first fitting rule of ``others`` decides; without any, the URL is
    allowed.  Null URLs and URLs without ``://`` have an empty host and path, and
    are allowed.  Columns of ``pages`` named like a result are replaced.
    """
    rules = sorted(SITES if sites is None else sites, key=lambda r: (-len(r.name), r.name))
    rules += UNWANTED if others is None else others

    @F.pandas_udf("rule string, verdict string")
    def verdicts(urls: pd.Series) -> pd.DataFrame:
        hits = Automaton([r.glob for r in rules]).match([u.replace("\0", " ").encode() for u in urls])
        chosen = np.where(hits.any(axis=1), hits.argmax(axis=1), len(rules))
        found = [*((r.name, r.verdict) for r in rules), (None, "allow")]
        return pd.DataFrame([found[i] for i in chosen], columns=["rule", "verdict"])

    rest = pages.drop("host", "path", "rule", "verdict")
    parts = rest.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = parts.withColumn("_judged", verdicts(F.concat(F.lit("."), "host", "path")))
    return judged.select(*parts.columns, "_judged.rule", "_judged.verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which listed site."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")
