"""Find credentials by their patterns and by their randomness, in built-in functions alone and without a shuffle.

Long unbroken strings are candidates unless the allow-list explains them. Inside a candidate, each run of one
character class is a secret if some window of it has the Shannon entropy of a random string of that class.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shipledger.llm.corpus import prepare_documents
from shipledger.llm.spans import let, matches


class CharacterClass(NamedTuple):
    """Runs of ``alphabet`` are reported as ``kind`` if ``window`` characters reach ``min_bits`` of entropy each."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


class SecretPattern(NamedTuple):
    """Matches of ``pattern`` are reported as ``kind`` if their ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Each threshold lies about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

ALLOW_LIST = (
    r"^[0-9_/+-]+$",  # numbers and dates
    r"^[A-Z]?[a-z_/-]+$|^[A-Z_/-]+$",  # words, paths and constants
    r"^(?:[A-Z]?[a-z]{2,}+[_/-]?)++$",  # camel-case names
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes of packages
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # stand-ins and alphabets
)


def find_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans`` of ``kind``, ``start``, ``end`` and ``entropy``.

    Spans count code points, and are ordered by start and then by kind as listed, patterns first. Spans of
    different kinds may overlap. ``entropy`` is that of the most random window, and null for a pattern's match.
    ``allow_list`` holds regular expressions that suppress a candidate; it never suppresses a pattern's match.
    A null or empty text has no spans.
    """
    text = col("text")
    found = [
        _find_pattern_spans(text, pattern, order)
        for order, pattern in enumerate(patterns)
    ]
    if classes:
        found.append(_find_entropy_spans(text, classes, allow_list, len(patterns)))
    spans = transform(
        sort_array(concat(*found)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        ),
    )
    return prepare_documents(docs).select("doc_id", spans.alias("spans"))


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of a string over ``alphabet``.

    The entropy is ``log2(window) - sum(count * log2(count)) / window``. As the window slides, one count falls and
    one rises, and the sum is corrected for these two alone.
    """

    def weight(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def recounted(state: Column, code: Column, change: int) -> Column:
        before = state["counts"][code]
        counts = transform(
            state["counts"],
            lambda count, index: count + when(index == code, change).otherwise(0),
        )
        return _build_entropy_state(
            counts,
            state["total"] + weight(before + change) - weight(before),
            state["lowest"],
        )

    def scan(codes: Column) -> Column:
        def slide(state: Column, position: Column) -> Column:
            shrunk = when(
                position >= window, recounted(state, get(codes, position - window), -1)
            ).otherwise(state)
            return let(
                let(shrunk, lambda rest: recounted(rest, codes[position], 1)),
                lambda grown: grown.withField(
                    "lowest",
                    least(
                        grown["lowest"], when(position >= window - 1, grown["total"])
                    ),
                ),
            )

        empty = _build_entropy_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1),
            empty,
            slide,
            lambda state: state["lowest"],
        )

    codes = transform(
        split(run, ""), lambda character: F.position(character, lit(alphabet)) - 1
    )
    return log2(lit(window)) - let(codes, scan) / window


def _build_entropy_state(counts: Column, total: Column, lowest: Column) -> Column:
    return struct(counts.alias("counts"), total.alias("total"), lowest.alias("lowest"))


def _find_pattern_spans(text: Column, pattern: SecretPattern, order: int) -> Column:
    long_enough = F.filter(
        matches(text, pattern.pattern),
        lambda match: length(
            regexp_extract(match["value"], pattern.pattern, pattern.group)
        )
        >= pattern.min_length,
    )
    return transform(
        long_enough,
        lambda match: _build_span(
            match["start"], match["end"], order, pattern.kind, lit(None)
        ),
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first: int,
) -> Column:
    def random_runs(
        candidate: Column,
        order: int,
        kind: str,
        alphabet: str,
        window: int,
        min_bits: float,
    ) -> Column:
        shift = candidate["start"]
        measured = transform(
            matches(candidate["value"], _build_run_pattern(alphabet, window)),
            lambda run: _build_span(
                shift + run["start"],
                shift + run["end"],
                order,
                kind,
                max_window_entropy(run["value"], alphabet, window),
            ),
        )
        return F.filter(measured, lambda span: span["entropy"] >= min_bits)

    def of_all_classes(candidate: Column) -> Column:
        return concat(
            *(
                random_runs(candidate, order, *entry)
                for order, entry in enumerate(classes, first)
            )
        )

    any_class = "".join(entry.alphabet for entry in classes)
    candidates = matches(
        text, _build_run_pattern(any_class, min(entry.window for entry in classes))
    )
    if allow_list:
        allowed = "|".join(f"(?:{entry})" for entry in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(allowed)
        )
    return flatten(transform(candidates, of_all_classes))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _build_span(
    start: Column, end: Column, order: int, kind: str, entropy: Column
) -> Column:
    """The first two fields decide the order of the spans."""
    return struct(
        start.alias("start"),
        lit(order).alias("order"),
        end.alias("end"),
        lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )
