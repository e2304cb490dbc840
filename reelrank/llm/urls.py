"""URL filtering by site rules and an exact-URL blocklist, using only DataFrame functions.

Each distinct URL is expanded into the few lookup keys it could match. A blocked Bloom filter of the rule and
blocklist keys discards most non-matching keys, and an exact join removes the remaining false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from reelrank.llm.bloom import BITS_PER_KEY, apply_bloom_filter
from reelrank.llm.corpus import size_aware_join, text_or_empty
from reelrank.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches credentials, "www.", a trailing dot and the default ports.
HOST_STRIP_PATTERN = r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
# Matches query parameters that only track the traffic source.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|\z)"
# Rules and blocklist URLs share one Bloom filter; these prefixes prevent key collisions.
RULE_KEY, ADDRESS_KEY = "rule ", "address "


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text between the host and ``?`` or ``#``, or an empty string."""
    return _extract_url_part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default port, repeated and trailing slashes, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), HOST_STRIP_PATTERN, "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"(?s)^(?=.)", "?")
    return when(host != "", concat(host, path, query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns to ``pages`` based on its ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match wins, and block wins ties. If no rule matches, a page
    is blocked when it is ``listed``, meaning its canonical URL equals that of a ``url`` in ``blocklist``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. URLs are never truncated for
    comparison. Rules with no host or verdict and blocklist URLs with no host are ignored; a rule with no path
    matches every path. Duplicate rows are preserved, existing columns with the five output names are
    overwritten, and every page is allowed if both ``rules`` and ``blocklist`` are empty.
    """
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    lookup = materialize(_build_rule_lookup(rules, blocklist))
    urls = (
        pages.select("url")
        .distinct()
        .withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
    )
    keys = urls.select("url", explode(_build_lookup_keys(rules)).alias("key"))
    candidates = apply_bloom_filter(keys, lookup, "key", bits_per_key)
    matches = size_aware_join(
        candidates, lookup, "key", payload_bytes=2 * octet_length("key")
    )
    rule_priority = struct(length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("url").agg(
        F.max(rule_priority).alias("best"), bool_or(isnull("rule")).alias("listed")
    )

    keyed_pages = pages.drop("host", "path", "rule", "listed", "verdict").select(
        "url", struct("*").alias("page")
    )
    # A matching rule is a substring of the URL, so the URL's length bounds its size.
    return size_aware_join(
        keyed_pages, best_matches, "url", "left", 2 * octet_length("url")
    ).select(
        "page.*",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "best.rule",
        coalesce("listed", lit(False)).alias("listed"),
        coalesce("best.verdict", lit(ALLOW)).alias("verdict"),
    )


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per lookup key with its verdict and rule. The rule is null for blocklist entries."""
    rule = concat("host", "path")
    rule_entries = rules.select(
        concat(lit(RULE_KEY), rule).alias("key"), rule.alias("rule"), "verdict"
    )
    url_key = concat(lit(ADDRESS_KEY), canonicalise_url(col("url")))
    blocklist_entries = blocklist.select(
        url_key.alias("key"), lit(BLOCK).alias("verdict")
    )
    entries = rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)
    return entries.groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Return a URL's lookup keys: its canonical form, plus its host suffix and path prefix at each rule length."""
    rule_lengths = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    rule_keys = [
        concat(
            lit(RULE_KEY),
            substring_index("host", ".", -num_labels),
            substring("path", 1, path_length),
        )
        for num_labels, path_length in sorted(rule_lengths)
    ]
    return array(concat(lit(ADDRESS_KEY), canonicalise_url(col("url"))), *rule_keys)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
