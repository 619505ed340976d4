"""URL filtering with a small set of host and path rules and a blocklist of any size.

A blocked Bloom filter of the blocklist's canonical URLs rules out most pages without a shuffle. Only candidate matches
are shuffled into an exact hash join with the blocklist, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from formloom.llm import bloom
from formloom.llm.columns import (
    with_columns_evaluated_once,
    select_case_sensitive,
    isolate_input_columns,
)
from formloom.operators import sizes
from formloom.operators.joins import lookup_join
from formloom.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a lower-case ``host`` and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return concat(lit("."), "host").endswith(f".{self.host}") & col(
            "path"
        ).startswith(self.path)


@isolate_input_columns("url")
def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = bloom.BITS_PER_KEY,
    max_blocks: int = bloom.MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to rows with a ``url``.

    The longest matching rule applies, with ties going to the earlier rule. If no rule matches, a page is blocked when its
    canonical URL equals that of a ``url`` in ``blocklist``. A URL that is null or lacks ``://`` has an empty host and
    path and no canonical form, so it is allowed in ``pages`` and ignored in ``blocklist``. Duplicate blocklist entries
    do not duplicate output rows.
    """
    blocked_urls = (
        _parse_urls(select_case_sensitive(blocklist, "url"))
        .select("canonical_url")
        .dropna()
        .distinct()
    )
    blocked_urls = materialize(
        blocked_urls.withColumn("listed", lit(True)), "blocklist"
    )
    probed_df = bloom.BloomFilter.of(
        blocked_urls.drop("listed"), bits_per_url, max_blocks
    ).probe(_parse_urls(pages), "suspect")

    lookup_df = (
        blocked_urls
        if sizes.fits_broadcast(blocked_urls)
        else blocked_urls.hint("shuffle_hash")
    )
    # A frequently crawled blocklisted URL is a hot key, so salt it with a hash of the columns that distinguish its rows.
    candidates_df = probed_df.filter("suspect").withColumn(
        "row_hash", F.hash(*_lightweight_columns(pages))
    )
    checked_df = lookup_join(
        candidates_df, lookup_df, ["canonical_url"], spread_by=["row_hash"]
    )
    combined_df = probed_df.filter("NOT suspect").unionByName(
        checked_df, allowMissingColumns=True
    )

    matched_rule = _first_matching_rule(rules)
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return combined_df.select(
        *pages.columns,
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], blocklist_verdict).alias("verdict"),
        "canonical_url",
        isnotnull("listed").alias("listed"),
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = with_columns_evaluated_once(
        df,
        host=translate(
            regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
        ),
        path=regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        query=regexp_extract(url, r"://[^?#]*\??([^#]*)", 1),
    )
    return with_columns_evaluated_once(
        parsed_df, canonical_url=when(url.contains("://"), _canonical_url())
    ).drop("query")


def _canonical_url() -> Column:
    """Build the canonical URL, with its query parameters sorted.

    Omits the scheme, user info, ``www.``, default port, redundant slashes, index page, tracking parameters and fragment.
    """
    host = regexp_replace(
        substring_index("host", "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    path = regexp_replace(regexp_replace("path", "//+", "/"), r"/(index\.html?)?\z", "")
    parameters = F.filter(
        split("query", "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    return regexp_replace(concat(host, path, lit("?"), query), r"\?\z", "")


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    matches = (
        when(
            rule.fits(),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in longest_first
    )
    return coalesce(*matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"))


def _lightweight_columns(df: DataFrame) -> list[str]:
    """Return the names of columns that are cheap to read: ``url`` and fixed-width ones such as ids and timestamps."""
    return [
        name
        for name, dtype in df.dtypes
        if name == "url" or dtype.startswith(("int", "bigint", "time", "date"))
    ]
