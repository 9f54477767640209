"""Compare the clearing run with a pure-Python reference implementation of its passes."""

import datetime as dt
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

from tallymark.model import (
    GL,
    REFERENCE_PAIRINGS,
    PLACEHOLDER_REFERENCE,
    SIDES,
    SWIFT,
    UNMATCHED,
)
from tests.brute_force import Item, all_items, match_by_rules, match_greedily
from tests.support import assert_same_rows, parametrize_queries, read_table_rows


def _get_valid_reference(item: Item, pairing: int) -> str | None:
    return (
        reference
        if (reference := item.references[pairing - 1])
        not in ("", PLACEHOLDER_REFERENCE)
        else None
    )


def _tokenize(text: str | None) -> list[str]:
    return [token.upper() for token in re.findall("[A-Za-z0-9]+", text or "")]


def _group_by_key(
    items: Sequence[Item], key_fn: Callable[[Item], tuple]
) -> list[list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key_fn(item)].append(item)
    return [group for key, group in groups.items() if None not in key]


def _split_by_side(items: Sequence[Item]) -> list[list[Item]]:
    return [[item for item in items if item.side == side] for side in SIDES]


def _iter_account_pairs(items: Sequence[Item]) -> Iterator[tuple[Item, Item]]:
    for account_items in _group_by_key(items, lambda item: (item.account,)):
        yield from itertools.product(
            *_split_by_side([item for item in account_items if item.amount is not None])
        )


def _make_ranked_matcher(rank_fn: Callable[[Item, Item], object]) -> Callable:
    def match_items(items: Sequence[Item]) -> list[tuple[Item, Item]]:
        candidates = (
            (p.id, rank_fn(p, line), line.id, p, line)
            for p, line in _iter_account_pairs(items)
        )
        best_line_by_posting, posting_by_line = {}, {}
        for *_, posting, line in sorted(
            candidate for candidate in candidates if candidate[1] is not None
        ):
            best_line_by_posting.setdefault(posting, line)
        for posting, line in best_line_by_posting.items():
            posting_by_line.setdefault(line, posting)
        return list(posting_by_line.items())

    return match_items


def _find_accepted_pairs(
    items: Sequence[Item], data_dir: str
) -> list[tuple[Item, Item]]:
    reviews = sorted(
        read_table_rows(data_dir, "match_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    latest_decisions = {
        (row["gl_id"], row["swift_id"]): row["accepted"]
        for row in reviews
        if row["accepted"] is not None
    }
    items_by_id = {(item.side, item.id): item for item in items}
    pairs = [
        tuple(map(items_by_id.get, zip(SIDES, ids)))
        for ids, accepted in latest_decisions.items()
        if accepted
    ]
    match_counts = Counter(item for pair in pairs if all(pair) for item in pair)
    return [pair for pair in pairs if all(match_counts[item] == 1 for item in pair)]


def _find_reversals(items: Sequence[Item]) -> Iterator[tuple[Item, Item]]:
    sorted_items = sorted(
        (i for i in items if i.amount),
        key=lambda item: (item.day or dt.date.max, item.id),
    )
    for group in _group_by_key(
        sorted_items,
        lambda item: (
            item.side,
            item.account,
            _get_valid_reference(item, 1),
            abs(item.amount),
        ),
    ):
        yield from zip(
            (item for item in group if item.amount < 0),
            (item for item in group if item.amount > 0),
        )


def _find_split_matches(items: Sequence[Item], pairing: int) -> Iterator[list[Item]]:
    for group in _group_by_key(
        [i for i in items if i.amount is not None],
        lambda i: (i.account, _get_valid_reference(i, pairing)),
    ):
        smaller_side, larger_side = sorted(_split_by_side(group), key=len)
        if len(smaller_side) == 1 < len(larger_side) and smaller_side[0].amount == sum(
            item.amount for item in larger_side
        ):
            yield group


def _rank_normalised_reference(posting: Item, line: Item) -> int | None:
    pairs = (
        enumerate(zip(posting.references, line.references))
        if posting.amount == line.amount
        else ()
    )
    normalised = (
        (n, "".join(_tokenize(gl_ref)), "".join(_tokenize(swift_ref)))
        for n, (gl_ref, swift_ref) in pairs
    )
    return min(
        (
            n
            for n, gl_ref, swift_ref in normalised
            if gl_ref == swift_ref and gl_ref not in ("", PLACEHOLDER_REFERENCE)
        ),
        default=None,
    )


def _rank_narrative_reference(posting: Item, line: Item) -> int | None:
    gl_refs = (
        ref.upper()
        for ref in (_get_valid_reference(posting, 1), _get_valid_reference(posting, 2))
        if ref and ref.isascii()
    )
    return (
        0
        if posting.amount == line.amount
        and set(gl_refs) & set(_tokenize(line.narrative))
        else None
    )


def _rank_reference_typo(posting: Item, line: Item) -> int | None:
    gl_ref = _get_valid_reference(posting, 1)
    swift_ref = _get_valid_reference(line, 1)
    if posting.amount != line.amount or not gl_ref or not swift_ref:
        return None
    distances = list(range(len(swift_ref) + 1))
    for i, gl_char in enumerate(gl_ref, start=1):
        prev_distances, distances = distances, [i]
        for j, swift_char in enumerate(swift_ref):
            distances.append(
                min(
                    prev_distances[j] + (gl_char != swift_char),
                    prev_distances[j + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return distances[-1] if distances[-1] in (1, 2) else None


def _rank_fee_tolerance(posting: Item, line: Item) -> object:
    amount_diff = abs(posting.amount - line.amount)
    is_match = amount_diff <= 50 and any(
        _get_valid_reference(posting, n)
        and _get_valid_reference(posting, n) == _get_valid_reference(line, n)
        for n in REFERENCE_PAIRINGS
    )
    return amount_diff if is_match else None


def _match_by_nearest_date(items: Sequence[Item]) -> list[tuple[Item, Item]]:
    items_by_id = {(item.side, item.id): item for item in items}
    candidates = (
        (p, line)
        for p, line in _iter_account_pairs(items)
        if p.amount and p.amount == line.amount and p.day and line.day
    )
    ranked = sorted(
        (abs((p.day - line.day).days), p.id, line.id) for p, line in candidates
    )
    return [
        (items_by_id[GL, gl_id], items_by_id[SWIFT, swift_id])
        for day_diff, gl_id, swift_id in match_greedily(ranked)
        if day_diff <= 3
    ]


def _expected_clearing_rows(data_dir: str) -> Iterator[dict]:
    passes = [
        ("manual_match_merge", lambda items: _find_accepted_pairs(items, data_dir)),
        ("reversal_pairs", _find_reversals),
        *(
            (
                "split_payment_match",
                lambda items, pairing=pairing: _find_split_matches(items, pairing),
            )
            for pairing in REFERENCE_PAIRINGS
        ),
        (
            "normalized_reference_match",
            _make_ranked_matcher(_rank_normalised_reference),
        ),
        ("narrative_reference_match", _make_ranked_matcher(_rank_narrative_reference)),
        ("mistyped_reference_match", _make_ranked_matcher(_rank_reference_typo)),
        ("tolerance_match", _make_ranked_matcher(_rank_fee_tolerance)),
        ("best_first_pairing", _match_by_nearest_date),
    ]
    outcomes = {
        item: (rule, None, None, None)
        for item, rule in match_by_rules(all_items(data_dir)).items()
    }
    for pass_name, matcher in passes:
        for matched_items in matcher(
            [item for item in all_items(data_dir) if item not in outcomes]
        ):
            first_ids = [
                min((item.id for item in side), default=None)
                for side in _split_by_side(matched_items)
            ]
            gl_total, swift_total = (
                sum(item.amount or 0 for item in side)
                for side in _split_by_side(matched_items)
            )
            outcomes |= dict.fromkeys(
                matched_items, (pass_name, *first_ids, swift_total - gl_total)
            )
    for item in all_items(data_dir):
        outcome = outcomes.get(item, (UNMATCHED, None, None, None))
        item_fields = {
            "side": item.side,
            "row_id": item.id,
            "account": item.account,
            "currency": item.currency,
        }
        outcome_fields = dict(
            zip(("cleared_by", "first_gl_id", "first_swift_id", "difference"), outcome)
        )
        yield item_fields | outcome_fields | {"amount": item.amount}


@parametrize_queries("open_item_clearing_run", cases=["sample", "awkward"])
def test_each_item_is_cleared_once_by_first_matching_pass(runs, query, case):
    assert_same_rows(runs.rows(query, case), _expected_clearing_rows(runs.folder(case)))
