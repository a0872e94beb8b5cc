"""Classify URLs with allow/block rules, falling back to their similarity to the allowed and the blocked URLs.

Each verdict has a variable-order, character-level Markov model: a context is used only if it meets a minimum count,
and Witten-Bell smoothing interpolates it with lower-order contexts. A URL's ratio is the difference between its two
per-character log-likelihoods. A quarter of the rule-matched URLs is held out from training to calibrate that ratio.
The models are tables that grow with the corpus, so they are joined and never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from shipledger.llm.corpus import text_or_empty
from shipledger.llm.logistic import fit_logistic
from shipledger.llm.spans import ascii_lower
from shipledger.llm.tasks import get_shuffle_partitions, stage_with_shuffle_cleanup
from shipledger.operators.frames import require_columns
from shipledger.operators.joins import lookup
from shipledger.scratch import release

VERDICTS = ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 4
_RATIO_DECIMALS = 2
_CALIBRATION_L2_PENALTY = 1e-3


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 5,
    min_context_count: int = 2,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of ``pages``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and
    ``block_probability``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and the URL
    is blocked if its probability exceeds ``threshold``. A URL that is null or lacks ``://`` has an empty host and
    path, and is scored like any other. URLs are deduplicated before training. With no rule-matched URL to calibrate
    on, every probability is 0.5. Null and duplicate ids are passed through, and other columns are ignored.
    """
    require_columns(pages, ["page_id", "url"], "The pages")
    if invalid_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(
            f"A rule either allows or blocks; got {sorted(invalid_verdicts)}."
        )
    page_urls = pages.select("page_id", text_or_empty("url").alias("url"))
    urls = stage_with_shuffle_cleanup(
        _apply_url_rules(page_urls.select("url").distinct(), rules)
    )

    has_rule = col("verdict").isNotNull()
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    examples = urls.select("url", when(~is_holdout, col("verdict")).alias("verdict"))
    scored = stage_with_shuffle_cleanup(
        urls.join(compute_likelihood_ratios(examples, order, min_context_count), "url")
    )
    release(urls)

    intercept, slope = _fit_platt_scaling(scored.where(has_rule & is_holdout))
    probability = 1 / (1 + exp(-intercept - slope * col("ratio")))
    verdict = coalesce("verdict", when(probability > threshold, BLOCK).otherwise(ALLOW))
    return lookup(page_urls, scored, ["url"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "ratio",
        probability.alias("block_probability"),
    )


def compute_likelihood_ratios(
    urls: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Return each URL's log-likelihood ``ratio`` in bits per character, positive if the block model fits better.
    The input must be unique on ``url``; rows with a ``verdict`` are used to train the models.
    """
    padded_url = concat(lit(_START * order), "url", lit(_END))
    ngrams = explode(
        regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")
    urls_with_id = stage_with_shuffle_cleanup(
        urls.withColumn("number", monotonically_increasing_id())
    )
    # Staged URLs are tiny compared with their exploded n-grams, so size-based partitioning would give far too few tasks.
    repartitioned = urls_with_id.repartition(
        get_shuffle_partitions(urls.sparkSession), "number"
    )
    occurrences = repartitioned.select("number", "verdict", ngrams)
    ngram_counts = stage_with_shuffle_cleanup(
        occurrences.groupBy("gram").agg(
            *(count_if(col("verdict") == v).alias(v) for v in VERDICTS)
        )
    )
    log_ratios = _compute_ngram_log_ratios(ngram_counts, order, min_context_count)
    release(ngram_counts)
    # Spark estimates the exploded n-grams to be as small as their URLs, and might broadcast them without the hint.
    scored_ngrams = lookup(
        occurrences.drop("verdict").hint("merge"), log_ratios, ["gram"]
    )
    url_ratios = scored_ngrams.groupBy("number").agg(avg("bits").alias("ratio"))
    return urls_with_id.join(url_ratios, "number").select("url", "ratio")


def _compute_ngram_log_ratios(
    ngram_counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Return the log ratio of the block and allow models' probabilities for the last character of each n-gram."""
    suffixes = ngram_counts.withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    ).withColumns(
        {
            "context": substr("gram", order + 1 - col("depth"), "depth"),
            "next": substring("gram", -1, 1),
        }
    )
    observed = suffixes.where(col(ALLOW) + col(BLOCK) > 0)
    transition_counts = stage_with_shuffle_cleanup(
        observed.groupBy("context", "next").agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    context_counts = stage_with_shuffle_cleanup(
        transition_counts.groupBy("context").agg(
            *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
            *(count_if(col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
        )
    )
    levels = lookup(
        suffixes.drop(*VERDICTS), transition_counts, ["context", "next"], "left"
    )
    levels = (
        lookup(levels, context_counts, ["context"], "left")
        .drop("context", "next")
        .fillna(0)
    )
    levels_by_ngram = levels.groupBy("gram").agg(
        sort_array(collect_list(struct(*levels.columns[1:]))).alias("levels")
    )

    def smoothed_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            num_successors = level[f"{verdict}_kinds"]
            meets_min_count = total >= max(min_context_count, 1)
            return when(
                meets_min_count,
                (level[verdict] + num_successors * lower_order_prob)
                / (total + num_successors),
            ).otherwise(lower_order_prob)

        return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    log_ratios = stage_with_shuffle_cleanup(
        levels_by_ngram.select(
            "gram",
            log2(smoothed_probability(BLOCK) / smoothed_probability(ALLOW)).alias(
                "bits"
            ),
        )
    )
    release(transition_counts, context_counts)
    return log_ratios


def _fit_platt_scaling(holdout: DataFrame) -> list[float]:
    """Fit Platt scaling on a histogram of all holdout ratios, which is small as they span at most a few hundred bits."""
    bins = (
        holdout.groupBy(F.round("ratio", _RATIO_DECIMALS), col("verdict") == BLOCK)
        .count()
        .collect()
    )
    ratios, is_blocked, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    num_blocked = counts @ is_blocked
    num_allowed = counts @ (1 - is_blocked)
    targets = np.where(
        is_blocked, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
    )
    return fit_logistic(
        ratios[:, None], targets, counts, _CALIBRATION_L2_PENALTY
    ).tolist()


def _apply_url_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url_pattern = r"://([^/?#]*)([^?#]*)"
    parsed_urls = urls.withColumns(
        {
            "host": ascii_lower(regexp_extract("url", url_pattern, 1)),
            "path": regexp_extract("url", url_pattern, 2),
        }
    )
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_urls.withColumn("longest", longest_match).select(
        "url", "host", "path", "longest.*"
    )
