"""Judging URLs by a few rules and a long list, with built-in functions alone."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    translate,
    when,
)

from skylag.llm.bloom import BlockedBloomFilter
from skylag.operators.joins import lookup_join
from skylag.scratch import compact_partitions, materialize, materialize_to_parquet

# Query parameters that only say where a click came from.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, wherever the path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column, number: int) -> Column:
    """The host (1), path (2) or query (3) after the first `://`; empty if there is none."""
    return regexp_extract(
        coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", number
    )


def url_host(url: Column) -> Column:
    """All between `://` and the path, with A to Z in lower case."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of one page, or null if there is no host.

    It leaves out the scheme, user, `www.`, default port, trailing slash, tracking parameters and
    fragment, and puts the other parameters in order.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda item: (item != "") & ~item.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(array_sort(parameters), "&"), lit(""))
    rest = concat_ws("?", rtrim(_extract_url_part(url, 2), lit("/")), query)
    return concat(nullif(host, lit("")), rest)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The name of the longest rule that fits `host` and `path`; of equals, the longer host."""
    chosen = lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), len(rule.host))):
        in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        fits = in_domain & col("path").startswith(rule.path)
        chosen = when(fits, rule.name).otherwise(chosen)
    return chosen


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    bits_per_url: float = 16,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block the URL of every row: by the longest rule that fits, or else by the list.

    `listed` holds URLs to block in `url_col`, in any spelling. Each row of `pages`, repeated or
    not, gives `page_id`, `host`, `path`, `rule` (null if none fits), `verdict`, `canonical_url`
    and `listed`. A URL that is null or lacks `://` has an empty host and path and is allowed; on
    the list, it is ignored. Of two rules for one host and path, `block` wins.

    A Bloom filter clears most rows where they are read. Only its possible hits are joined with
    the list, each distinct URL once, which removes the false ones.
    """
    url = col(url_col).cast("string")
    key = "canonical_url"
    entries = materialize(listed.select(canonical_url(url).alias(key)).distinct())
    urls = pages.select(
        col(id_col).alias("page_id"),
        url_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical_url(url).alias(key),
    )
    possible, cleared = BlockedBloomFilter.of(entries, key, bits_per_url).split(
        urls, key
    )
    possible = materialize_to_parquet(compact_partitions(possible))
    confirmed = entries.rows.join(
        possible.select(key).distinct().hint("shuffle_hash"), key
    )
    hits = materialize(confirmed.withColumn("listed", lit(True)))

    is_listed = col("listed").isNotNull()
    blocking = [rule.name for rule in rules if rule.verdict == "block"]
    rule = col("rule")
    blocked = when(rule.isNull(), is_listed).otherwise(rule.isin(blocking))
    return (
        lookup_join(possible, hits, [key], "left")
        .unionByName(cleared, allowMissingColumns=True)
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("verdict", when(blocked, "block").otherwise("allow"))
        .select(
            "page_id", "host", "path", "rule", "verdict", key, is_listed.alias("listed")
        )
    )
