"""Quality filtering by weak supervision.

Each rule votes good, votes bad or abstains. A label model estimates rule accuracies from the full corpus,
and documents are filtered on their posterior probability of being good. Unlike a filter that requires
every rule to pass, this retains prose with a single outlier signal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, try_divide, when

from hirehouse.functions.columns import named
from hirehouse.llm.columns import unused_column_name
from hirehouse.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from hirehouse.llm.signals import text_signals
from hirehouse.session import write_through

# Hard limits on word count and the percentage of words in repeated phrases, enforced regardless of votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios are unreliable below this word count, so ratio-based rules abstain.
MIN_WORDS_FOR_RATIOS = 10


@dataclass(frozen=True)
class QualityRule:
    """Labelling function on ``signal`` or ``signal / per``: GOOD within ``good``, BAD outside ``tolerated``."""

    name: str
    signal: str
    per: str | None
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        """Return GOOD, BAD or ABSTAIN for a struct of signals."""
        value = signals[self.signal]
        if self.per:
            value = when(
                signals["n_words"] >= MIN_WORDS_FOR_RATIOS,
                try_divide(value, signals[self.per]),
            )
        return (
            when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words", None, good=(100, inf), tolerated=(25, inf)),
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3, 7.5), tolerated=(2, 15)
    ),
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerated=(0, 0.1)),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerated=(0, 0.5)
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerated=(0, 0.5),
    ),
    QualityRule(
        "dominant_word", "n_top_word", "n_words", good=(0, 0.15), tolerated=(0, 0.3)
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars", good=(0, 0.1), tolerated=(0, 0.4)
    ),
    QualityRule("digits", "n_digits", "word_chars", good=(0, 0.05), tolerated=(0, 0.3)),
    QualityRule(
        "lettered_words",
        "n_lettered_words",
        "n_words",
        good=(0.9, 1),
        tolerated=(0.75, 1),
    ),
    QualityRule(
        "plain_words", "n_plain_words", "n_words", good=(0.65, 1), tolerated=(0.4, 1)
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        good=(0.02, 0.3),
        tolerated=(0.002, 0.5),
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row and return its id, signals, ``base_failed``, ``kept``, ``quality`` and ``objections``.

    ``quality`` is the posterior probability of being good, and ``objections`` lists the rules that voted
    bad. Each text is scanned once, in full. Null, empty or blank text has no words and fails. Null and
    duplicate ids pass through, and duplicate rows each contribute to the fit. Other columns are ignored,
    and empty input gives empty output.
    """
    signals_df = write_through(
        docs.select(
            named(id_column).alias("id"), text_signals(text_column).alias("signals")
        )
    )
    signals, votes = col("signals"), col("votes")
    votes_df = signals_df.withColumn("votes", _votes(signals, rules))
    model = fit_label_model(votes_df, votes, len(rules))
    failed_rules = (when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules))
    return votes_df.select(
        col("id").alias(id_column),
        "signals.*",
        _fails_base_checks(signals).alias("base_failed"),
        _passes_quality_filter(signals, votes, model, min_probability).alias("kept"),
        model.probability(votes).alias("quality"),
        concat_ws(",", *failed_rules).alias("objections"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, preserving all columns.

    Signals are computed twice, once to fit and once to filter. This avoids shuffling the text and needs no id.
    """
    signals_column = unused_column_name(docs, "_signals")
    votes_column = unused_column_name(docs, "_votes")
    votes_df = docs.withColumn(signals_column, text_signals(text_column)).withColumn(
        votes_column, _votes(col(signals_column), rules)
    )
    model = fit_label_model(votes_df, col(votes_column), len(rules))
    return votes_df.filter(
        _passes_quality_filter(
            col(signals_column), col(votes_column), model, min_probability
        )
    ).drop(signals_column, votes_column)


def _votes(signals: Column, rules: Sequence[QualityRule]) -> Column:
    return array(*(rule.vote(signals) for rule in rules))


def _fails_base_checks(signals: Column) -> Column:
    num_words = signals["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def _passes_quality_filter(
    signals: Column, votes: Column, model: LabelModel, min_probability: float
) -> Column:
    return ~_fails_base_checks(signals) & (model.probability(votes) >= min_probability)
