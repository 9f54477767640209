"""Analyst decisions on proposed pairs, and the resolutions and matching rules derived from them."""

import itertools
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymark.frames import create_small_dataframe
from tallymark.functions.money import count_where
from tallymark.model import GL, SWIFT
from tallymark.operators.items import ITEM_KEY, PAIR_KEY, join_pair_items
from tallymark.operators.proposals import FEE_TOLERANCE
from tallymark.scale.groups import last_per_key
from tallymark.storage import materialize


def get_latest_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each pair, ignoring reviews without a decision."""
    return last_per_key(
        reviews.filter("accepted IS NOT NULL"), PAIR_KEY, ["reviewed_at", "review_id"]
    )


def manual_resolutions(open_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return a resolution for each open item in an accepted pair.

    The resolution is ``manual`` if neither item of the pair is in another accepted pair, and ``conflict`` otherwise.
    """
    accepted_pairs = join_pair_items(
        get_latest_decisions(reviews).filter("accepted"), open_items.select(*ITEM_KEY)
    )
    unpivot_expr = f"stack(2, '{GL}', gl_id, swift_id, '{SWIFT}', swift_id, gl_id) AS (side, row_id, counterpart_id)"
    claim_counts = materialize(
        accepted_pairs.selectExpr(unpivot_expr, "review_id")
        .groupBy(*ITEM_KEY)
        .agg(
            count_where().alias("claims"),
            *(F.min(name).alias(name) for name in ("counterpart_id", "review_id")),
        )
    )
    # A review covers at most two items, so these window partitions cannot be skewed.
    is_applied = "claims = 1 AND count_if(claims = 1) OVER (PARTITION BY review_id) = 2 AS is_applied"
    return claim_counts.selectExpr("*", is_applied).selectExpr(
        *ITEM_KEY,
        "if(is_applied, 'manual', 'conflict') AS resolution",
        "if(is_applied, counterpart_id, NULL) AS counterpart_id",
        "if(is_applied, review_id, NULL) AS review_id",
    )


def build_pair_predicates(
    tolerance: Decimal = FEE_TOLERANCE, max_days: int = 3
) -> dict[str, str]:
    """Return named SQL predicates that compare a posting with a statement line, for building candidate rules."""
    return {
        "amount": "posting.amount = line.amount",
        "close": f"abs(posting.amount - line.amount) <= {Decimal(tolerance)}",
        "day": "posting.value_date = line.value_date",
        "near": f"abs(datediff(posting.value_date, line.value_date)) <= {max_days}",
        "ref": "posting.trans_num = line.transaction_ref",
    }


def discover_rules(
    items: DataFrame,
    reviews: DataFrame,
    min_precision: float = 0.9,
    max_predicates: int = 3,
) -> DataFrame:
    """Learn an ordered list of matching rules from analyst decisions by greedy sequential covering.

    Each round selects the rule that meets ``min_precision`` and covers the most remaining accepted pairs. Spark
    aggregates the decided pairs to counts per combination of predicate results (at most 32 rows), and the rules are
    selected from those counts on the driver.
    """
    predicates = build_pair_predicates()
    outcomes = (
        join_pair_items(get_latest_decisions(reviews), items)
        .groupBy(
            *(
                expr(f"({predicate}) IS TRUE AS {name}")
                for name, predicate in predicates.items()
            )
        )
        .agg(
            count_where("accepted").alias("accepted"),
            count_where("NOT accepted").alias("rejected"),
        )
        .collect()
    )
    candidate_rules = [
        rule
        for size in range(1, max_predicates + 1)
        for rule in itertools.combinations(sorted(predicates), size)
    ]
    threshold = Fraction(str(min_precision))
    selected_rules = []
    while True:
        scored_rules = []
        for rule in candidate_rules:
            covered = [
                outcome for outcome in outcomes if all(outcome[name] for name in rule)
            ]
            accepted, rejected = (
                sum(outcome[decision] for outcome in covered)
                for decision in ("accepted", "rejected")
            )
            if covered and accepted >= threshold * (accepted + rejected):
                scored_rules.append((rule, accepted, rejected))
        if not scored_rules:
            break
        rule, accepted, rejected = min(
            scored_rules,
            key=lambda score: (-score[1], len(score[0]), "+".join(score[0])),
        )
        selected_rules.append(
            (len(selected_rules) + 1, "+".join(rule), accepted, rejected)
        )
        outcomes = [
            outcome for outcome in outcomes if not all(outcome[name] for name in rule)
        ]
    schema = (
        "round_no int, rule_tests string, accepted_count bigint, rejected_count bigint"
    )
    return create_small_dataframe(items.sparkSession, selected_rules, schema)
