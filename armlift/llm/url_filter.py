"""URL filter: a list of host and path rules, then a weighted vocabulary.

Every word has a weight, and different words that weigh 1 together reject an address.
Words that only occur in addresses of unwanted sites are *strict*: one is
enough. Words that ordinary addresses also use are *soft*: it takes several. A team's
own vocabulary can come from a table. An Aho-Corasick automaton finds all of them in
one pass over the address; a hit counts only if no letter or digit touches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): holds for the host and its subdomains below the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
STRICT = (
    "adult", "betting", "camgirls", "casino", "casinos", "cialis", "escort", "escorts", "hentai", "jackpot",
    "milf", "nsfw", "phishing", "pills", "poker", "porn", "porno", "roulette", "sex", "spam", "torrent",
    "viagra", "warez", "webcams", "xxx",
)
SOFT = (
    "ads", "bet", "bets", "bonus", "buy", "cheap", "click", "coupon", "crypto", "dating", "deal", "deals",
    "discount", "free", "hot", "loan", "loans", "lottery", "offer", "popup", "prize", "promo", "replica",
    "sale", "track", "tracker", "tracking", "win", "winner",
)
#: Different soft words that reject an address.
SOFT_LIMIT = 2
VOCABULARY = {word: 1 / SOFT_LIMIT for word in SOFT} | {word: 1.0 for word in STRICT}
#: Most words that a vocabulary may have, as every task holds all of them.
VOCABULARY_WORDS = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path of an address; both empty without ``://``."""
    found = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(found, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(found, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct of rule and verdict of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits)


def read_vocabulary(words: DataFrame) -> dict[str, float]:
    """A vocabulary from a table of ``word`` and ``weight``; words repeated in it keep their largest weight.

    Words are compared in lower case. NULLs and empty words are left out.
    """
    words = words.select(F.lower("word").alias("word"), F.col("weight").cast("double").alias("weight"))
    words = words.where("word <> '' AND weight > 0").groupBy("word").agg(F.max("weight").alias("weight"))
    found = words.limit(VOCABULARY_WORDS + 1).collect()
    if len(found) > VOCABULARY_WORDS:
        raise ValueError(f"a vocabulary may have {VOCABULARY_WORDS} words")
    return {row["word"]: row["weight"] for row in found}


def vocabulary_verdict(vocabulary: dict[str, float]):
    """A pandas UDF that gives ``allow`` or ``block`` for lower-case addresses."""

    @F.pandas_udf("string")
    def judge(addresses: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word, weight in vocabulary.items():
            automaton.add_word(word, (len(word), weight))
        automaton.make_automaton()

        def verdict(text: str) -> str:
            seen: dict[str, float] = {}
            for end, (size, weight) in automaton.iter(text) if vocabulary else ():
                start = end - size + 1
                if text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum():
                    continue
                seen[text[start : end + 1]] = weight
                if sum(seen.values()) > 1 - 1e-9:  # thirds may add up to a little less
                    return "block"
            return "allow"

        for part in addresses:
            yield part.map(verdict)

    return judge


def filter_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple = RULES,
    vocabulary: dict[str, float] = VOCABULARY,
) -> DataFrame:
    """Host, path, rule and verdict for every address.

    The longest rule that fits decides; without one, the vocabulary does. A
    null address or one without ``://`` has an empty host and path and is
    allowed unless its words reject it. Every input row gives one row; other
    columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    judge = vocabulary_verdict(vocabulary)
    return (
        pages.select(
            id_col, F.lower(F.coalesce(url_col, F.lit(""))).alias("_url"), host.alias("host"), path.alias("path")
        )
        .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
        .select(
            id_col,
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce(F.col("_rule.verdict"), judge("_url")).alias("verdict"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict on its address."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
