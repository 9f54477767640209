"""The rule cascade: try rules in priority order, each on the items that earlier rules left on both sides.

All items that share a key found on both sides match, so no pairs are formed: a rule only has to learn which sides
are present under each key. Columns that every rule compares (by default amount and currency) cut the items into
independent *blocks*, and one shuffle by block then serves all the rules.
"""

import itertools
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, lit, when
from pyspark.sql.types import NumericType

from tallymark.frames import with_unused_columns_packed
from tallymark.functions.parsing import to_day, to_number
from tallymark.functions.text import quoted
from tallymark.model import FEEDS, IS_GL, IS_OPEN, REFERENCE_PAIRINGS, UNMATCHED
from tallymark.operators.items import (
    BOTH_SIDES_MASK,
    ITEM_KEY,
    SIDE_BITMASK,
    build_feed_items,
    pairing_reference_sql,
    shield_extras,
)
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import key_hash_sql, materialize_if_large
from tallymark.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchRule:
    """A posting and a line match when these columns are equal, position by position, and none is null."""

    name: str
    gl_columns: Sequence[str]
    swift_columns: Sequence[str]

    def __post_init__(self):
        if not self.gl_columns or len(self.gl_columns) != len(self.swift_columns):
            raise ValueError(
                f"Rule {self.name!r} must name equally many columns, at least one, on each side"
            )
        if self.name == UNMATCHED:
            raise ValueError(
                f"{UNMATCHED!r} is the label of leftovers and cannot name a rule"
            )

    @property
    def comparisons(self) -> list[tuple[str, str]]:
        return list(zip(self.gl_columns, self.swift_columns))


BLOCKING_KEY = ("dc_amount", "currency")
DEFAULT_RULES = tuple(
    MatchRule(f"Rule {n}", (gl, *BLOCKING_KEY), (swift, *BLOCKING_KEY))
    for n, (gl, swift) in REFERENCE_PAIRINGS.items()
)
MATCH_GROUP_KEY = (*BLOCKING_KEY, "matching_rule", "match_ref")
REFERENCE_COLUMNS = tuple(dict.fromkeys(itertools.chain(*REFERENCE_PAIRINGS.values())))
CORE_COLUMNS = (
    "side",
    "row_id",
    "account",
    "amount",
    "value_date",
    *BLOCKING_KEY,
    *REFERENCE_COLUMNS,
)
# The columns that a rule can name on either side, beside those of the side's own feed.
DERIVED_COLUMNS = ("account", "amount", "value_date", *BLOCKING_KEY)

_PARSERS = {"number": to_number, "date": to_day}


def find_missing_columns(
    rule: MatchRule, gl_columns: Iterable[str], swift_columns: Iterable[str]
) -> list[str]:
    """The columns that a rule names and its side lacks, as ``gl.<name>`` or ``swift.<name>``."""
    sides = (
        ("gl", rule.gl_columns, set(gl_columns)),
        ("swift", rule.swift_columns, set(swift_columns)),
    )
    return [
        f"{side}.{name}"
        for side, needed, present in sides
        for name in needed
        if name not in present
    ]


def remap_rule_columns(
    rules: Sequence[MatchRule], *extras: Mapping[str, str]
) -> list[MatchRule]:
    """The rules under the names that ``shield_extras`` gave to each side. A derived column keeps its meaning."""

    def renamed(columns: Sequence[str], own: Mapping[str, str]) -> list[str]:
        return [
            name if name in DERIVED_COLUMNS else own.get(name, name) for name in columns
        ]

    return [
        MatchRule(
            rule.name, *map(renamed, (rule.gl_columns, rule.swift_columns), extras)
        )
        for rule in rules
    ]


def filter_usable_rules(
    rules: Sequence[MatchRule], items: DataFrame, gl: DataFrame, swift: DataFrame
) -> list[MatchRule]:
    """The rules that name only their own feed's columns or those derived for items. The others are logged."""
    derived = set(items.columns) - {*gl.columns, *swift.columns} | {
        "amount",
        "value_date",
    }
    gl_columns, swift_columns = (
        derived | set(feed.columns) & set(items.columns) for feed in (gl, swift)
    )
    usable = []
    for rule in rules:
        if missing := find_missing_columns(rule, gl_columns, swift_columns):
            log.warning(
                "Rule %r is skipped; missing columns: %s", rule.name, ", ".join(missing)
            )
        else:
            usable.append(rule)
    return usable


def _compared_columns(rules: Sequence[MatchRule]) -> set[str]:
    return {name for rule in rules for name in (*rule.gl_columns, *rule.swift_columns)}


def _common_blocking_key(rules: Sequence[MatchRule]) -> list[str]:
    return [
        name
        for name in rules[0].gl_columns
        if all((name, name) in rule.comparisons for rule in rules)
    ]


def _column_type(items: DataFrame, name: str) -> str:
    data_type = items.schema[name].dataType
    return "number" if isinstance(data_type, NumericType) else data_type.simpleString()


def _get_comparison_parsers(
    items: DataFrame, rule: MatchRule, gl: str, swift: str
) -> list[Callable[[str], Column]]:
    """How to read two compared columns. Text that faces a number or a date is read as one."""
    kinds = [_column_type(items, gl), _column_type(items, swift)]
    if kinds[0] == kinds[1]:
        return [expr, expr]
    typed = [_PARSERS[kind] for kind in kinds if kind in _PARSERS]
    if "string" not in kinds or not typed:
        raise ValueError(
            f"Rule {rule.name!r} cannot compare {gl} ({kinds[0]}) with {swift} ({kinds[1]})"
        )
    return [typed[0] if kind == "string" else expr for kind in kinds]


def _comparison_column(
    items: DataFrame, rule: MatchRule, gl: str, swift: str
) -> Column:
    read_posting, read_line = _get_comparison_parsers(items, rule, gl, swift)
    return call_function(
        "if", expr(IS_GL), read_posting(quoted(gl)), read_line(quoted(swift))
    )


def with_rule_key(items: DataFrame, rule: MatchRule) -> tuple[DataFrame, list[str]]:
    """Give each of a rule's comparisons one column for both sides, and name those columns in the rule's order."""
    key = [
        gl if gl == swift else f"_key_{place}"
        for place, (gl, swift) in enumerate(rule.comparisons)
    ]
    differing = {
        name: pair for name, pair in zip(key, rule.comparisons) if name not in pair
    }
    return (
        items.withColumns(
            {
                name: _comparison_column(items, rule, *pair)
                for name, pair in differing.items()
            }
        ),
        key,
    )


def _is_eligible(label: str, key: Sequence[str]) -> str:
    return " AND ".join(
        [f"{label} = '{UNMATCHED}'", *(f"{quoted(name)} IS NOT NULL" for name in key)]
    )


def _apply_rule(
    items: DataFrame, groups: GroupStrategy, rule: MatchRule, labels: Sequence[str]
) -> DataFrame:
    """Give the rule's name, in each label column, to the open items whose key is open on both sides."""
    keyed, key = with_rule_key(items, rule)
    sides = {
        f"_sides_{label}": f"bit_or(if({_is_eligible(label, key)}, {SIDE_BITMASK}, 0))"
        for label in labels
    }
    relabelled = {
        label: when(
            expr(f"{label} = '{UNMATCHED}' AND {found} = {BOTH_SIDES_MASK}"), rule.name
        ).otherwise(expr(label))
        for label, found in zip(labels, sides)
    }
    helpers = [*sides, *(name for name in key if name.startswith("_key_"))]
    return groups.totals(keyed, key, **sides).withColumns(relabelled).drop(*helpers)


def apply_cascades(
    items: DataFrame, groups: GroupStrategy, orders: Mapping[str, Sequence[MatchRule]]
) -> DataFrame:
    """Run several cascades over the items of whole blocks, each into the label column that names it.

    Cascades that are waiting for the same rule share one pass: all six orders of three rules take seven passes.
    """
    waiting = {label: list(rules) for label, rules in orders.items()}
    items = items.withColumns(dict.fromkeys(orders, lit(UNMATCHED)))
    rules = list(
        {rule.name: rule for rule in itertools.chain(*orders.values())}.values()
    )
    for rule in itertools.cycle(rules):
        if not any(waiting.values()):
            break
        if due := [
            label
            for label, rest in waiting.items()
            if rest and rest[0].name == rule.name
        ]:
            items = _apply_rule(items, groups, waiting[due[0]][0], due)
            for label in due:
                waiting[label].pop(0)
    return items


def label_within_blocks(
    items: DataFrame, groups: GroupStrategy, rules: Sequence[MatchRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``matching_rule`` inside ``per_group``, for operators that go on working in the same blocks."""
    return apply_cascades(items, groups, {"matching_rule": rules})


def _mark_all_unmatched(items: DataFrame) -> DataFrame:
    return items.withColumn("matching_rule", lit(UNMATCHED))


def _label_rule_by_rule(items: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Rules with no column in common take one shuffle each, in which items that cannot match scatter by id."""
    items = _mark_all_unmatched(items)
    for rule in rules:
        keyed, key = with_rule_key(materialize_if_large(items), rule)
        bucket = (
            f"if({_is_eligible('matching_rule', key)}, {key_hash_sql(key)}, row_id)"
        )
        bucketed = MatchRule(
            rule.name, ["_bucket", *rule.gl_columns], ["_bucket", *rule.swift_columns]
        )
        items = apply_per_group(
            keyed.withColumn("_bucket", expr(bucket)),
            ["_bucket"],
            lambda part, groups, rule=bucketed: _apply_rule(
                part, groups, rule, ["matching_rule"]
            ),
        ).drop("_bucket")
    return items


def cascade(items: DataFrame, rules: Sequence[MatchRule] = DEFAULT_RULES) -> DataFrame:
    """Add ``matching_rule`` to stacked items: the name of the first rule that matches, or ``Unmatched``."""

    def label(rows: DataFrame) -> DataFrame:
        if rules and (block := _common_blocking_key(rules)):
            return apply_per_group(
                rows,
                block,
                lambda part, groups: label_within_blocks(part, groups, rules),
                _mark_all_unmatched,
            )
        return _label_rule_by_rule(rows, rules)

    # A rule that compares unlike types is refused before any job has started.
    for rule in rules:
        for gl, swift in rule.comparisons:
            _get_comparison_parsers(items, rule, gl, swift)
    return with_unused_columns_packed(
        items, [*ITEM_KEY, *_compared_columns(rules)], label
    )


def build_core_items(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, *extra: str
) -> DataFrame:
    """Items cut down to the core columns and the extra ones named, so that working tables stay narrow."""
    return build_feed_items(gl, swift, mapping).selectExpr(*CORE_COLUMNS, *extra)


def reconcile(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, *extra: str
) -> DataFrame:
    """One item per feed row, labelled by the default rules."""
    return cascade(build_core_items(gl, swift, mapping, *extra))


def reconcile_by_rules(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """One item per feed row, labelled by the caller's rules. A rule that names a missing column is skipped."""
    shielded, extras = zip(*map(shield_extras, (gl, swift), FEEDS))
    items = build_feed_items(*shielded, mapping)
    rules = filter_usable_rules(remap_rule_columns(rules, *extras), items, *shielded)
    needed = {*CORE_COLUMNS, *_compared_columns(rules)}
    return cascade(
        items.selectExpr(*(quoted(name) for name in items.columns if name in needed)),
        rules,
    )


def open_items(
    gl: DataFrame, swift: DataFrame, mapping: DataFrame, *extra: str
) -> DataFrame:
    """The items that the default rules leave unmatched, stored once for the operators that search among them."""
    return materialize(
        reconcile(gl, swift, mapping, *extra).filter(IS_OPEN).drop("matching_rule")
    )


def matched_in_blocks(items: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Label by the default rules and add ``match_ref``, which completes ``MATCH_GROUP``; it is null on open items."""
    cases = " ".join(
        f"WHEN '{rule.name}' THEN {pairing_reference_sql(n)}"
        for n, rule in zip(REFERENCE_PAIRINGS, DEFAULT_RULES)
    )
    return label_within_blocks(items, groups).withColumn(
        "match_ref", expr(f"CASE matching_rule {cases} END")
    )
