"""Allowing and blocking web addresses: path rules of hosts first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: One of these as a word of an address blocks it.
STRICT = "adult porn porno pornhub xxx xvideos xnxx hentai camgirl camgirls milf escort escorts warez keygen malware phishing".split()
#: So many different ones of these block it.
SOFT = (
    "spam ads tracker sex sexy nude nudes naked erotic erotica fetish dating hookup webcam casino casinos poker bets betting slots jackpot lottery gambling "
    "viagra cialis pills pharmacy crack cracked serial torrent torrents replica payday loans free cheap win bonus"
).split()
SOFT_HITS = 2


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to the path, query or fragment, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of an address, from its slash up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (`host/path`) that fit: its host or a subdomain, and the start of its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def vocabulary_hits(address: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """(strict, different soft) terms that stand as whole words in a lower-case address."""
    strict, soft = 0, set()
    for end, (term, weight) in automaton.iter(address):
        start = end + 1 - len(term)
        if (start and address[start - 1].isalnum()) or address[end + 1 : end + 2].isalnum():
            continue
        if weight == "strict":
            strict += 1
        else:
            soft.add(term)
    return strict, len(soft)


def _automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for weight, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], id: str = "page_id", url: str = "url",
    strict: Sequence[str] = tuple(STRICT), soft: Sequence[str] = tuple(SOFT), soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """One row per row of `pages`: its id, `host`, `path`, `rule` and `verdict` (allow or block).

    `rules` maps `host/path` to a verdict; the longest that fits decides. Where none fits, an
    address is blocked for one strict term or for `soft_hits` different soft ones, found as whole
    words anywhere in it. NULL, and text without `://`, has an empty host and path, no rule and is
    judged by its words. Repeated rows and NULL ids give a row each; an empty table gives an empty
    one. Other columns of `pages` are not read.
    """
    named = pages.select(id, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(url).alias("_url"))
    rule = longest_rule(F.col("host"), F.col("path"), list(rules))
    decided = F.lit(None).cast("string")
    for name, verdict in rules.items():
        decided = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(decided)
    named = named.withColumn("rule", rule).select(id, "host", "path", "rule", decided.alias("verdict"), "_url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(strict, soft)
        for batch in batches:
            verdicts = []
            for verdict, address in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist()):
                if verdict is None:
                    bad, doubtful = vocabulary_hits((address or "").lower(), automaton)
                    verdict = "block" if bad or doubtful >= soft_hits else "allow"
                verdicts.append(verdict)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(verdicts, pa.string())], names=batch.schema.names[:5])

    return named.mapInArrow(run, StructType(named.schema.fields[:5]))
