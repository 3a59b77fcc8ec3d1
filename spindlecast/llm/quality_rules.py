"""Quality filtering by weak supervision.

Each labelling rule votes to approve, object or abstain. No labels are needed: assuming the rules are conditionally
independent given the latent quality, expectation-maximisation estimates each rule's accuracy on good and bad documents
from their agreement (Dawid and Skene, 1979). Documents are filtered on their posterior probability of being good, so an
unreliable rule cannot reject one on its own. All text processing runs in Spark SQL.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.quality_measures import compute_quality_metrics
from spindlecast.llm.tables import stage

APPROVE, ABSTAIN, OBJECT = 1, 0, -1
# The model is fitted to the counts of distinct vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12
# Hard filter: texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Priors for rule accuracy and class balance, and their strength as a pseudo-count of documents.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 20
_TOLERANCE, _MAX_STEPS = 1e-9, 500


class Rule(NamedTuple):
    """A labelling rule defined by two SQL predicates on the columns from `compute_quality_metrics`.

    The rule abstains if neither predicate is true, and objects if both are.
    """

    name: str
    approves: str
    objects: str


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars OR n_letterless_words > 0.2 * n_words",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule("shouting", "n_shouts = 0", "n_shouts > 0.1 * n_words"),
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 4 AND 8",
        "word_chars / n_words NOT BETWEEN 3 AND 12",
    ),
    Rule(
        "variety",
        "n_distinct_words >= pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
    Rule("stutter", "n_stutters <= 0.03 * n_words", "n_stutters > 0.2 * n_words"),
    Rule(
        "repeated_passages",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 1 AND n_dup_lines = 0",
        "n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines >= 0.9 * n_lines",
        "n_ended_lines < 0.3 * n_lines",
    ),
    Rule(
        "stop_words",
        "n_stop_words >= sqrt(n_words) / 3 OR n_stop_words >= 10",
        "n_stop_words < 2 AND n_words >= 50",
    ),
    Rule("insults", "n_insults = 0", "n_insults >= 2"),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for every possible vote."""
        return [
            {
                APPROVE: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                OBJECT: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad, strict=True)
        ]

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for index, weights in enumerate(self.evidence()):
            log_odds += F.lit([weights[OBJECT], weights[ABSTAIN], weights[APPROVE]])[
                votes[index] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))


def apply_labelling_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each text's quality metrics and `votes`, one per rule. All rules abstain on a text with no words."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    vote_exprs = (
        f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {rule.objects} THEN {OBJECT} WHEN {rule.approves} THEN {APPROVE}"
        f" ELSE {ABSTAIN} END"
        for rule in rules
    )
    return compute_quality_metrics(docs).selectExpr(
        "*", f"array({', '.join(vote_exprs)}) AS votes"
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the `votes` column. Only the vote pattern counts are collected to the driver."""
    pattern_counts = dict(
        sorted(
            (tuple(votes), count)
            for votes, count in votes_df.groupBy("votes").count().collect()
        )
    )
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_STEPS):
        previous = model
        model = _run_em_step(model, pattern_counts)
        if (
            math.dist(previous.on_good + previous.on_bad, model.on_good + model.on_bad)
            < _TOLERANCE
        ):
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each document's metrics, `objections` (rule names), `quality` (the posterior), `base_failed` and `kept`.

    Only `doc_id` and `text` are read. Texts are never truncated. A null or empty text has no words and fails the hard
    filter. Duplicate rows and rows with a null id are each scored and counted. `threshold` is inclusive. Empty input
    yields an empty result.
    """
    votes_df = stage(apply_labelling_rules(docs, rules))
    votes = F.col("votes")
    scored_df = votes_df.withColumns(
        {
            "objections": F.filter(
                F.lit([rule.name for rule in rules]),
                lambda _, index: votes[index] == OBJECT,
            ),
            "quality": fit_label_model(votes_df, len(rules)).posterior(votes),
            "base_failed": F.expr(BASE_FAILURE),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    ).drop("votes")


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that pass the quality filter, with all their columns.

    Each row is passed through as a struct in `doc_id`, which avoids a join that would shuffle the text.
    """
    scored_df = score_quality(
        docs.select(F.struct("*").alias("doc_id"), "text"), rules, threshold
    )
    return scored_df.filter("kept").select("doc_id.*")


def _run_em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one expectation-maximisation step and return the updated model."""
    rule_weights = model.evidence()
    prior = model.prior_log_odds()
    good_votes, bad_votes = (
        [dict.fromkeys(weights, 0.0) for weights in rule_weights] for _ in range(2)
    )
    good_total = 0.0
    for votes, count in pattern_counts.items():
        expected_good = count / (
            1
            + math.exp(
                -prior
                - sum(
                    weights[vote]
                    for weights, vote in zip(rule_weights, votes, strict=True)
                )
            )
        )
        good_total += expected_good
        for index, vote in enumerate(votes):
            good_votes[index][vote] += expected_good
            bad_votes[index][vote] += count - expected_good
    sensitivities = [
        _smoothed_rate(votes[APPROVE], votes[OBJECT], _PRIOR_ON_GOOD)
        for votes in good_votes
    ]
    specificities = [
        _smoothed_rate(votes[OBJECT], votes[APPROVE], _PRIOR_ON_BAD)
        for votes in bad_votes
    ]
    # Constrain each rule to be no worse than chance. This also prevents label switching.
    specificities = [
        max(tnr, 1 - tpr) for tpr, tnr in zip(sensitivities, specificities, strict=True)
    ]
    good_share = _smoothed_rate(
        good_total, sum(pattern_counts.values()) - good_total, _PRIOR_GOOD_SHARE
    )
    return LabelModel(good_share, tuple(sensitivities), tuple(specificities))


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )
