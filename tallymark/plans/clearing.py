"""Clear items left open by the cascade using analyst decisions and additional matchers, leaving only true breaks.

Passes run in descending order of confidence, each on the items still open, so no item is matched twice. A pass
returns the items it clears, each keyed by the lowest posting id and line id of its *match set*.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallymark.frames import union_by_name
from tallymark.model import (
    GL,
    IS_GL,
    IS_OPEN,
    REFERENCE_PAIRINGS,
    SWIFT,
    TOTAL_TYPE,
    UNMATCHED,
)
from tallymark.operators.cascade import reconcile
from tallymark.operators.date_pairing import best_first_pairs
from tallymark.operators.decisions import manual_resolutions
from tallymark.operators.items import ITEM_KEY
from tallymark.operators.many_to_one import split_members
from tallymark.operators.pairing import reversal_pairs
from tallymark.operators.proposals import (
    propose_by_narrative_reference,
    by_normalized_reference,
    by_tolerance,
)
from tallymark.operators.typos import by_mistyped_reference
from tallymark.scale.groups import with_group_totals
from tallymark.storage import (
    run_concurrently,
    replace_table,
    materialize_split,
    working_tables,
)

ClearingPass = Callable[[DataFrame], DataFrame]

_MATCH_SET_KEY = ("first_gl_id", "first_swift_id")
_OUTPUT_COLUMNS = (*ITEM_KEY, "account", "currency", "amount")
# The last pass that reads the narrative column, which is dropped from intermediate tables from here on.
_NARRATIVE_PASS = "narrative_reference_match"


def _make_pairing_pass(matcher: ClearingPass) -> ClearingPass:
    """Wrap a matcher as a clearing pass. If several postings match the same line, the lowest ``gl_id`` wins."""

    def run_pass(items: DataFrame) -> DataFrame:
        proposals_by_line = matcher(items).groupBy(
            col("swift_id").alias("first_swift_id")
        )
        pairs = proposals_by_line.agg(F.min("gl_id").alias("first_gl_id"))
        return pairs.selectExpr(
            f"stack(2, '{GL}', first_gl_id, '{SWIFT}', first_swift_id) AS (side, row_id)",
            *_MATCH_SET_KEY,
        )

    return run_pass


def _get_accepted_pairs(reviews: DataFrame, items: DataFrame) -> DataFrame:
    manual_matches = manual_resolutions(items, reviews).filter(
        f"resolution = 'manual' AND {IS_GL}"
    )
    return manual_matches.selectExpr("row_id AS gl_id", "counterpart_id AS swift_id")


def _match_reversals(items: DataFrame) -> DataFrame:
    return reversal_pairs(items).selectExpr(
        "side",
        "explode(array(debit_id, credit_id)) AS row_id",
        f"if({IS_GL}, least(debit_id, credit_id), NULL) AS first_gl_id",
        f"if({IS_GL}, NULL, least(debit_id, credit_id)) AS first_swift_id",
    )


def _passes(reviews: DataFrame) -> Iterator[tuple[str, ClearingPass]]:
    yield "manual_match_merge", _make_pairing_pass(
        partial(_get_accepted_pairs, reviews)
    )
    yield "reversal_pairs", _match_reversals
    for pairing in REFERENCE_PAIRINGS:
        yield "split_payment_match", partial(split_members, pairing=pairing)
    yield "normalized_reference_match", _make_pairing_pass(by_normalized_reference)
    yield _NARRATIVE_PASS, _make_pairing_pass(
        lambda items: propose_by_narrative_reference(items).filter("same_amount")
    )
    yield "mistyped_reference_match", _make_pairing_pass(by_mistyped_reference)
    yield "tolerance_match", _make_pairing_pass(by_tolerance)
    yield "best_first_pairing", _make_pairing_pass(best_first_pairs)


def run_clearing(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, reviews: DataFrame, output: str
) -> DataFrame:
    """Overwrite the ``cleared_items`` and ``open_items`` tables in the output folder and return their union.

    ``cleared_by`` names the rule or pass that cleared an item. Match sets cleared by a pass also have a
    ``difference``: the line total minus the posting total.
    """
    spark = gl.sparkSession
    with working_tables():
        reconciled = reconcile(gl, swift, mapping, "narrative")
        open_folder, matched_folder = materialize_split(reconciled, IS_OPEN)
        matched = spark.read.schema(reconciled.schema).parquet(matched_folder)
        remaining = (
            spark.read.schema(reconciled.schema)
            .parquet(open_folder)
            .drop("matching_rule")
        )
        cleared_folders = []
        for name, run_pass in _passes(reviews):
            projected = (
                remaining.drop("narrative") if name == _NARRATIVE_PASS else remaining
            )
            tagged = projected.join(
                run_pass(remaining), list(ITEM_KEY), "left"
            ).withColumn("cleared_by", lit(name))
            cleared_folder, open_folder = materialize_split(
                tagged, f"coalesce({', '.join(_MATCH_SET_KEY)}) IS NOT NULL"
            )
            cleared_folders.append(cleared_folder)
            remaining = (
                spark.read.schema(tagged.schema)
                .parquet(open_folder)
                .drop("cleared_by", *_MATCH_SET_KEY)
            )

        cleared = spark.read.schema(
            tagged.select(*_OUTPUT_COLUMNS, "cleared_by", *_MATCH_SET_KEY).schema
        ).parquet(*cleared_folders)
        with_difference = with_group_totals(
            cleared, _MATCH_SET_KEY, difference=f"sum(if({IS_GL}, -amount, amount))"
        )
        with_difference = with_difference.withColumn(
            "difference", expr(f"CAST(coalesce(difference, 0) AS {TOTAL_TYPE})")
        )
        matched = matched.selectExpr(*_OUTPUT_COLUMNS, "matching_rule AS cleared_by")
        breaks = remaining.selectExpr(*_OUTPUT_COLUMNS, f"'{UNMATCHED}' AS cleared_by")
        return union_by_name(
            run_concurrently(
                spark,
                partial(
                    replace_table,
                    union_by_name([with_difference, matched]),
                    output,
                    "cleared_items",
                ),
                partial(replace_table, breaks, output, "open_items"),
            )
        )
