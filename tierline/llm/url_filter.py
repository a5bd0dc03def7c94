"""URL filtering by explicit rules, falling back to host reputation when no rule matches. Runs entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tierline.folders import Folder, temporary_folder
from tierline.llm.joins import GroupSummary

ALLOW, BLOCK = "allow", "block"

# The most common two-label public suffixes. Pass the full Public Suffix List if you need complete coverage.
MULTI_LABEL_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.nz co.uk co.za com.ar com.au com.br com.cn com.mx gov.uk org.uk".split()
)

# Keywords that flag a page as gambling, drug or adult spam.
SPAM_WORDS = ("bets", "casino", "jackpot", "pills", "porn", "viagra", "xxx")

_LEVELS = ("suffix", "domain", "site")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def apply(self, host: Column, path: Column) -> Column:
        """Return a struct of the rule's ``name`` and ``verdict`` if it matches, otherwise null."""
        matches = (
            (host == self.host) | host.endswith(f".{self.host}")
        ) & path.startswith(self.path)
        return when(
            matches,
            struct(lit(self.name).alias("name"), lit(self.verdict).alias("verdict")),
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the path, query or fragment. Empty if absent."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query and fragment. Empty if the URL has no host."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def is_likely_spam(
    html: Column | str,
    spam_words: Sequence[str] = SPAM_WORDS,
    max_symbol_ratio: float = 0.04,
) -> Column:
    """Flag an unlabelled page as spam if its visible text contains a spam word or exceeds ``max_symbol_ratio``.

    Returns null for a page with no visible text.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    spam_pattern = "|".join(rf"\Q{word}\E" for word in spam_words) or "(?!)"

    def classify_text(text: Column) -> Column:
        has_excess_symbols = regexp_count(
            text, lit("[#*$%&|!]")
        ) > max_symbol_ratio * length(text)
        return when(
            text != "", has_excess_symbols | text.rlike(rf"(?i)\b(?:{spam_pattern})\b")
        )

    # Bind the text to a lambda variable so the markup is stripped once, not once per reference.
    return transform(
        array(trim(regexp_replace(html, markup_pattern, " "))), classify_text
    )[0]


@dataclass(frozen=True)
class HostReputation:
    """An empirical Bayes model that estimates each host's bad-page rate and blocks hosts by its lower bound.

    The beta priors are hierarchical: a host's is centred on its registered domain's rate, a domain's on its
    suffix's rate, and a suffix's on the global rate. Each level's prior strength is estimated from the
    variance between siblings. A host is blocked if its posterior mean minus ``deviations`` standard
    deviations exceeds ``tolerated``.
    """

    tolerated: float = 0.5
    deviations: float = 1.645
    long_suffixes: tuple[str, ...] = MULTI_LABEL_SUFFIXES
    default_strength: float = 10.0
    strength_range: tuple[float, float] = (2.0, 1_000.0)

    def judge(
        self, pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = ()
    ) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``lower_bound`` per page.

        ``outcomes`` has the columns ``url`` and ``bad``; rows with a null ``bad`` add no evidence. The longest
        matching rule takes precedence, with ties broken by rule order. A host without outcomes uses its domain's
        prior. If there are no outcomes at all, only rules can block. Null URLs and URLs without a host are
        grouped under the empty host. Only ``page_id`` and ``url`` are read from ``pages``. Duplicate rows are
        preserved, and empty input produces empty output.
        """
        urls = pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
        urls = urls.withColumn("site", _normalise_host(col("host")))
        scored_urls = self.of_sites(urls.select("site"), outcomes).attach(
            urls, ["page_id", "path"]
        )
        rule_matches = (
            rule.apply(col("host"), col("path"))
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        )
        matched_rule = coalesce(
            *rule_matches, lit(None).cast("struct<name string, verdict string>")
        )
        verdict = coalesce(
            matched_rule["verdict"],
            when(col("lower_bound") > self.tolerated, BLOCK).otherwise(ALLOW),
        )
        decision_cols = matched_rule["name"].alias("rule"), verdict.alias("verdict")
        return scored_urls.select(
            "page_id", "host", "path", *decision_cols, "bad_share", "lower_bound"
        )

    def of_sites(self, sites: DataFrame, outcomes: DataFrame) -> GroupSummary:
        """Compute ``bad_share`` and ``lower_bound`` for every ``site`` that is requested or has outcomes."""
        labelled_sites = outcomes.select(
            _normalise_host(extract_host("url")).alias("site"),
            col("bad").cast("boolean").cast("double"),
        )
        all_sites = sites.withColumn("asked", lit(1)).unionByName(
            labelled_sites, allowMissingColumns=True
        )
        site_counts = all_sites.groupBy("site").agg(
            count("asked").alias("members"),
            count("bad").cast("double").alias("trials"),
            coalesce(F.sum("bad"), lit(0.0)).alias("bad"),
        )
        with temporary_folder(sites.sparkSession, "reputation") as temp_folder:
            hierarchy = GroupSummary.store(
                site_counts.withColumns(self._ancestors(col("site"))),
                _LEVELS,
                temp_folder,
            )
            bad_share = col("bad_share")
            stddev = sqrt(bad_share * (1 - bad_share) / (col("weight") + 1))
            lower_bound = greatest(bad_share - self.deviations * stddev, lit(0.0))
            posterior = self._posterior(hierarchy, temp_folder).select(
                "site", "members", bad_share, lower_bound.alias("lower_bound")
            )
            return GroupSummary.store(posterior, ["site"])

    def _posterior(self, level: GroupSummary, temp_folder: Folder) -> DataFrame:
        """Compute the beta posterior's mean and total ``weight`` for each node in one level of the hierarchy."""
        parent_keys = level.keys[:-1]
        prior_strength = self._strength(level.rows, parent_keys)
        # Cap the effective sample size that a child contributes to its parent at ``prior_strength + 1`` pages.
        discount = (prior_strength + 1) / (col("trials") + prior_strength)
        discounted_sums = [
            F.sum(discount * col(name)).alias(name) for name in ("trials", "bad")
        ]
        if parent_keys:
            parents = level.rows.groupBy(*parent_keys).agg(
                count("*").alias("members"), *discounted_sums
            )
            parents = GroupSummary.store(parents, parent_keys, temp_folder)
            priors = self._posterior(parents, temp_folder).select(
                *parent_keys, "members", col("bad_share").alias("prior")
            )
            nodes = GroupSummary.store(priors, parent_keys, temp_folder).attach(
                level.rows, level.keys
            )
        else:
            trials, bad_count = level.rows.agg(*discounted_sums).first()
            nodes = level.rows.withColumn(
                "prior", lit(((bad_count or 0) + 0.5) / ((trials or 0) + 1))
            )
        weight = col("trials") + prior_strength
        return nodes.withColumns(
            {
                "weight": weight,
                "bad_share": (col("bad") + prior_strength * col("prior")) / weight,
            }
        )

    def _strength(self, children: DataFrame, parent_keys: list[str]) -> float:
        """Estimate the beta-binomial prior strength (alpha + beta) by the method of moments over all sibling groups."""
        trials, bad_count = col("trials"), col("bad")
        total_trials = F.sum(trials)
        dof = count("*") - 1
        mean = F.sum(bad_count) / F.sum(trials)
        sibling_groups = children.filter(trials > 0).groupBy(*parent_keys)
        sibling_groups = sibling_groups.agg(
            (
                F.sum(bad_count * bad_count / trials)
                - total_trials * mean * mean
                - mean * (1 - mean) * dof
            ).alias("excess"),
            (
                mean
                * (1 - mean)
                * (total_trials - F.sum(trials * trials) / total_trials - dof)
            ).alias("possible"),
        )
        excess_variance, max_excess = sibling_groups.agg(
            F.sum("excess"), F.sum("possible")
        ).first()
        if (max_excess or 0) < 1e-9:
            return self.default_strength
        min_strength, max_strength = self.strength_range
        return (
            min(max(max_excess / excess_variance - 1, min_strength), max_strength)
            if excess_variance > 0
            else max_strength
        )

    def _ancestors(self, site: Column) -> dict[str, Column]:
        """Derive a site's public suffix and registered domain. An IP address is its own domain, with an empty suffix."""
        suffix = substring_index(site, ".", -1)
        domain = substring_index(site, ".", -2)
        for num_labels in sorted({name.count(".") + 1 for name in self.long_suffixes}):
            candidate_suffix = substring_index(site, ".", -num_labels)
            is_public_suffix = candidate_suffix.isin(*self.long_suffixes)
            suffix = when(is_public_suffix, candidate_suffix).otherwise(suffix)
            domain = when(
                is_public_suffix, substring_index(site, ".", -num_labels - 1)
            ).otherwise(domain)
        is_ip_address = site.rlike(r"^(?:[0-9.]*|\[.*\])$")
        return {
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "domain": when(is_ip_address, site).otherwise(domain),
        }


def _normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")
