"""URL filtering with a weighted vocabulary and explicit host rules.

A rule names a host and the start of a path. It holds for that host and all
its subdomains, and the longest fitting rule decides. Other URLs are searched
for listed terms with an Aho-Corasick automaton: one strict term, or several
different soft terms, reject the URL. A term counts only as a whole word, so
"essex" or "grape" reject nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALLOW, BLOCK = "allow", "block"

# Each entry lists the forms of one term. Terms that reject a URL on their own:
STRICT_TERMS = (
    "camgirl camgirls", "camsex sexcam sexcams", "cialis", "escorts", "hentai", "milf milfs",
    "porn porno pornos pornography", "pornhub", "redtube", "viagra", "warez", "xhamster", "xnxx", "xvideos", "xxx",
    "youporn",
)
# Terms that reject a URL only together: adult content, gambling, medicine and money offers, advertising, piracy.
SOFT_TERMS = (
    "adult adults", "dating", "erotic erotica", "escort", "fetish fetishes", "lingerie", "naked", "nude nudes nudity",
    "sex sexy sexual", "stripper strippers striptease", "swinger swingers", "webcam webcams",
    "bet bets betting bettor bettors", "bingo", "blackjack", "bonus bonuses", "casino casinos",
    "gamble gambler gamblers gambling", "jackpot jackpots", "lottery lotteries lotto", "poker", "prize prizes",
    "roulette",
    "slot slots", "wager wagers wagering",
    "win wins winner winners winning",
    "cheap cheaper cheapest", "discount discounts", "free freebie freebies", "loan loans", "payday",
    "pharmacy pharmacies", "pill pills", "replica replicas", "spam spammer spammers spamming",
    "ad ads advert adverts advertising", "affiliate affiliates", "banner banners", "clickbait", "popup popups",
    "promo promos promotion promotions", "sponsor sponsored sponsors", "track tracker trackers tracking",
    "crack cracked cracks", "keygen keygens", "torrent torrents",
)
SOFT_LIMIT = 2

# Host, path start, verdict.
HOST_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


class HostRules:
    """Longest fitting (host, path start) rule for a URL."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for host, path, verdict in rules:
            self.by_host.setdefault(host, []).append((path, verdict))

    def fit(self, host: str, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        labels = host.split(".")
        for i in range(len(labels)):
            name = ".".join(labels[i:])
            for start, verdict in self.by_host.get(name, ()):
                if path.startswith(start) and (best[0] is None or len(name + start) > len(best[0])):
                    best = (name + start, verdict)
        return best


class Vocabulary:
    """Counts different strict and soft terms that stand in a URL as whole words; the forms of a term count once."""

    def __init__(self, strict: Sequence[str], soft: Sequence[str]):
        import ahocorasick

        self.terms = ahocorasick.Automaton()
        for weight, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                for word in term.lower().split():
                    self.terms.add_word(word, (len(word), term, weight))
        if len(self.terms):
            self.terms.make_automaton()

    def hits(self, url: str | None) -> tuple[int, int]:
        text = (url or "").lower()
        found: dict[str, set[str]] = {"strict": set(), "soft": set()}
        for end, (length, term, weight) in self.terms.iter(text) if len(self.terms) else ():
            start = end - length + 1
            if not text[start - 1 : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                found[weight].add(term)
        return len(found["strict"]), len(found["soft"])


def judge_urls(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str, str]] = HOST_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, strict_hits, soft_hits)`` for each URL.

    An entry of ``strict`` or ``soft`` is one term, with its forms separated by
    spaces. ``rule`` is the host and path start of the rule that decided, else null.
    A null URL, or one without ``://``, has an empty host and path; a null
    URL holds no terms and is allowed. Repeated rows are judged each; an
    empty table gives an empty result; further columns are ignored.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"))
    kind = rows.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vocabulary = HostRules(rules), Vocabulary(strict, soft)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("host", "path", "rule", "verdict", "strict_hits", "soft_hits")}
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule, verdict = known.fit(host, path)
                n_strict, n_soft = vocabulary.hits(url)
                if verdict is None:
                    verdict = BLOCK if n_strict or n_soft >= soft_limit else ALLOW
                for name, value in zip(out, (host, path, rule, verdict, n_strict, n_soft)):
                    out[name].append(value)
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, k) for v, k in zip(out.values(), kinds))], ["id", *out]
            )

    schema = f"id {kind}, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every crawled page's URL."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
