"""Quality rules evaluated as a short-circuit cascade, using only built-in DataFrame functions.

A document is rejected by the first rule that it fails, and later rules are not evaluated for it.
The rules are therefore profiled on a sample and ordered by rejections per unit of cost. The order affects the
run time and which rule is reported, but never whether a document is kept.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    lit,
    try_divide,
    when,
)

from reelrank.llm.corpus import sample_texts, text_or_empty
from reelrank.llm.text_measures import (
    TEXT_MEASURES,
    WORD_MEASURES,
    bind_once,
    split_words,
)
from reelrank.sources.scratch import materialize

SAMPLE_ROWS = 2000
# Costs below this fraction of the baseline job's run time are too small to measure reliably.
TIMING_RESOLUTION = 0.1


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. The ``broken`` predicate receives the ``text_measures`` metric columns by name."""

    name: str
    broken: Callable[[Mapping[str, Column]], Column]

    @property
    def measures(self) -> set[str]:
        """The names of the metrics that the rule reads."""
        accessed = defaultdict(lambda: lit(0))
        self.broken(accessed)
        return set(accessed)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's run time on the sample and its rejection rate among the documents that pass the earlier rules."""

    rule: QualityRule
    seconds: float
    rejected_share: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 3 * m["n_characters"]),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 35 * m["n_characters"]),
    QualityRule("digits", lambda m: 100 * m["n_digits"] > 35 * m["n_characters"]),
    QualityRule(
        "word_length",
        lambda m: ~floor(try_divide(m["word_chars"], m["n_words"])).isin(*range(2, 15)),
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> list[RuleEstimate]:
    """Order the rules by their cost and selectivity, measured on about ``sample_rows`` documents."""
    sample = materialize(sample_texts(docs, sample_rows, seed))
    metrics = _build_metric_columns()
    failed_rules = array_compact(
        array(*(when(rule.broken(metrics), rule.name) for rule in rules))
    )
    # One row per combination of failed rules. This job also warms up the code that is timed next.
    failure_counts = (
        sample.select(failed_rules.alias("broken")).groupBy("broken").count().collect()
    )
    overhead = min(_time_condition(sample, col("text") == "") for _ in range(2))
    seconds = {
        rule.name: max(
            _time_condition(sample, rule.broken(metrics)) - overhead,
            overhead * TIMING_RESOLUTION,
        )
        for rule in rules
    }
    return order_rules(
        rules, seconds, {frozenset(names): count for names, count in failure_counts}
    )


def order_rules(
    rules: Sequence[QualityRule],
    seconds: Mapping[str, float],
    failure_counts: Mapping[frozenset[str], int],
) -> list[RuleEstimate]:
    """Greedily order the rules by rejections per second among the documents not yet rejected.

    ``failure_counts`` maps each set of failed rules to its document count. Ties go to the cheaper rule.
    """
    pending, cascade = list(rules), []
    while pending:
        rejected = {
            rule: sum(
                count for names, count in failure_counts.items() if rule.name in names
            )
            for rule in pending
        }
        best = max(
            pending,
            key=lambda rule: (rejected[rule] / seconds[rule.name], -seconds[rule.name]),
        )
        cascade.append(
            RuleEstimate(
                best,
                seconds[best.name],
                rejected[best] / max(1, sum(failure_counts.values())),
            )
        )
        failure_counts = {
            names: count
            for names, count in failure_counts.items()
            if best.name not in names
        }
        pending.remove(best)
    return cascade


def apply_quality_rules(
    docs: DataFrame, cascade: Sequence[RuleEstimate], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that ``text`` fails, or null) and the metrics in ``metric_names``.

    The requested metrics are computed for every document and reused by the rules. A null text is treated as
    empty, so it is too short; long texts are never truncated. Rows are evaluated independently, so duplicates get
    the same result and empty input yields no rows. Existing columns with the same names are overwritten.
    """
    metrics = _build_metric_columns()
    with_metrics = docs.withColumns({name: metrics[name] for name in metric_names})
    return with_metrics.withColumn(
        "rejected_by",
        _first_failed_rule(cascade, {name: col(name) for name in metric_names}),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Filter out the rows that :func:`apply_quality_rules` would reject, leaving all columns unchanged."""
    return docs.filter(_first_failed_rule(plan_cascade(docs, rules), {}).isNull())


def _build_metric_columns(words: Column | None = None) -> dict[str, Column]:
    text = text_or_empty()
    inputs = (TEXT_MEASURES, text), (
        WORD_MEASURES,
        split_words(text) if words is None else words,
    )
    return {
        name: metric(column).cast("long")
        for metrics, column in inputs
        for name, metric in metrics.items()
    }


def _first_failed_rule(
    cascade: Sequence[RuleEstimate], precomputed: dict[str, Column]
) -> Column:
    """Return the name of the first failed rule, or null. ``coalesce`` short-circuits from left to right.

    The text is split into words only once, at the first rule that needs a word metric not in ``precomputed``.
    """

    def evaluate_rules(
        rules: Sequence[QualityRule], words: Column | None = None
    ) -> Column:
        metrics = _build_metric_columns(words) | precomputed
        return coalesce(
            *(when(rule.broken(metrics), rule.name) for rule in rules),
            lit(None).cast("string"),
        )

    rules = [step.rule for step in cascade]
    missing_word_metrics = WORD_MEASURES.keys() - precomputed.keys()
    head = list(
        takewhile(lambda rule: missing_word_metrics.isdisjoint(rule.measures), rules)
    )
    if not (tail := rules[len(head) :]):
        return evaluate_rules(head)
    return coalesce(
        evaluate_rules(head),
        bind_once(
            split_words(text_or_empty()), lambda words: evaluate_rules(tail, words)
        ),
    )


def _time_condition(sample: DataFrame, condition: Column) -> float:
    start = time.perf_counter()
    sample.select(condition.alias("broken")).write.format("noop").mode("append").save()
    return time.perf_counter() - start
