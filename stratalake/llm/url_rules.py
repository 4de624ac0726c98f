"""Allow and block rules for URLs, by a sort-merge range join.

A host written from its top-level label down, with a dot after every label, is
a prefix of the keys of all its subdomains, so the host of a rule covers one
interval of sorted keys.  URLs are range-partitioned by key, which splits a
host of any size, and every partition is swept in order with a stack of the
nested rules around the current key.  Of these, the longest whose path the
URL's path starts with decides.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_table

#: (host and path, verdict); a rule holds for its host and all subdomains.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")


def _key(host: str) -> str:
    return "".join(label + "." for label in reversed(host.split(".")))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every URL in ``pages`` (page_id, url; other columns are ignored).

    ``rules`` are sent to every task, so they should stay below a million.  A
    rule text given twice keeps its last verdict.  A null URL, or one without
    ``://``, has an empty host and path, which no rule fits; without a rule the
    verdict is ``default``.
    """
    spans: dict[str, list[tuple[str, str, str]]] = {}
    for text, verdict in dict(rules).items():
        host, slash, path = text.partition("/")
        spans.setdefault(_key(host.lower()), []).append((slash + path, text, verdict))
    spans = {k: sorted(v, key=lambda r: -len(r[0])) for k, v in sorted(spans.items())}

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coming = iter(spans)
        ahead = next(coming, None)
        around: list[str] = []
        for frame in frames:
            rule, verdict = [], []
            for key, path in zip(frame["key"], frame["path"]):
                while ahead is not None and ahead <= key:
                    while around and not ahead.startswith(around[-1]):
                        around.pop()
                    around.append(ahead)
                    ahead = next(coming, None)
                while around and not key.startswith(around[-1]):
                    around.pop()
                fits = [r for begin in around for r in spans[begin] if path.startswith(r[0])]
                best = max(fits, key=lambda r: len(r[1]), default=(None, None, default))
                rule.append(best[1])
                verdict.append(best[2])
            yield pd.DataFrame({"page_id": frame["page_id"], "host": frame["host"], "path": frame["path"], "rule": rule, "verdict": verdict})

    rest = _after_scheme("url")
    keyed = (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
             .select("page_id", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
                     F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
             .withColumn("key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))))
    return (keyed.repartitionByRange("key", "path", "page_id").sortWithinPartitions("key")
            .mapInPandas(sweep, "page_id long, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judged_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), RULES)
