"""Approximate queries using mergeable sketches, for cases where an exact result would require a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_union_agg,
)

from tallymark.functions.money import count_where
from tallymark.functions.parsing import finite_or_null
from tallymark.functions.text import real_reference
from tallymark.model import HAS_STATUS, IS_GL, IS_SWIFT, MONEY_TYPE, REFERENCE_PAIRINGS
from tallymark.operators.cascade import BLOCKING_KEY
from tallymark.operators.items import pairing_reference_sql
from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.storage import materialize

# 2^14 registers or entries give a standard error below 1%.
_SKETCH_PRECISION = 14
# Merge global sketches in two stages so that no single task receives a sketch from every input partition.
_MERGE_BUCKETS = 256
_MERGE_BUCKET_SQL = f"pmod(spark_partition_id(), {_MERGE_BUCKETS}) AS lane"

# Each Bloom filter page is one Spark bitmap, sized for 12 bits per key on average and at least 10.
_BLOOM_PAGE_BITS = 32_768
_USUAL_KEYS = _BLOOM_PAGE_BITS // 12
_MOST_KEYS = _BLOOM_PAGE_BITS // 10
_BLOOM_HASH_COUNT = 8


def daily_reference_sketches(feeds: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the unioned feeds' valid primary references per side and load date."""
    with_reference = feeds.withColumn(
        "ref", real_reference(pairing_reference_sql(1))
    ).filter("ref IS NOT NULL")
    return with_reference.groupBy("side", expr("date(loaded_at) AS day")).agg(
        count_where().alias("row_count"),
        hll_sketch_agg("ref", _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_reference_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct reference counts per day, per month and overall by merging the daily sketches."""
    periods = daily_sketches.selectExpr(
        "*", "explode(array(string(day), left(string(day), 7), 'all')) AS period_name"
    )
    return periods.groupBy("side", "period_name").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def estimate_open_item_quantiles(
    ledger: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate amount and age percentiles of unmatched items per currency, within a relative ``rank_error``."""
    values = (
        ledger.filter(HAS_STATUS["unmatched"])
        .withColumns(
            {
                "dc_amount": expr("double(dc_amount)"),
                "ageing": finite_or_null("double(ageing)"),
            }
        )
        .unpivot("currency", ["dc_amount", "ageing"], "measure_name", "value")
        .filter("value IS NOT NULL")
    )
    estimates = percentile_approx(
        "value",
        [percentile / 100 for percentile in percentiles],
        math.ceil(10 / rank_error),
    )
    return (
        values.groupBy("currency", "measure_name")
        .agg(
            count_where().alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percent_level, estimate)")
        .select("currency", "measure_name", "percent_level", "value_count", "estimate")
    )


def find_frequent_amounts(items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find, in one pass, all amounts with a relative frequency of at least ``min_support`` and none below half of it.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the total, here under ``min_support / 4``.
    """
    num_counters = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    # The aggregates skip null keys, which avoids a separate filter that would parse the amounts again.
    keyed = items.selectExpr(
        "concat(string(dc_amount), ' ', currency) AS key", _MERGE_BUCKET_SQL
    )
    partial_sketches = keyed.groupBy("lane").agg(
        expr(
            f"approx_top_k_accumulate(key, {num_counters}) FILTER (WHERE key IS NOT NULL) AS sketch"
        ),
        count("key").alias("items"),
    )
    # Group by a constant so that empty input yields no rows; approx_top_k_combine cannot handle empty input.
    merged = partial_sketches.filter("items > 0").groupBy(lit(True))
    merged = merged.agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("items").alias("item_total"),
    )
    return (
        merged.selectExpr(
            "item_total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key, count_estimate)",
        )
        .filter(
            f"key IS NOT NULL AND count_estimate >= item_total * {0.75 * min_support}"
        )
        .selectExpr(
            "substr(key, instr(key, ' ') + 1) AS currency",
            f"CAST(substring_index(key, ' ', 1) AS {MONEY_TYPE}) AS dc_amount",
            "count_estimate",
            "item_total",
        )
    )


def estimate_reference_overlap(
    feeds: DataFrame, gl_columns: Sequence[str], swift_columns: Sequence[str]
) -> DataFrame:
    """Use theta sketches to estimate distinct and shared valid references for each GL/SWIFT column pair."""
    names = [*gl_columns, *swift_columns]
    buckets = feeds.selectExpr(*names, _MERGE_BUCKET_SQL).groupBy("lane")
    partial_sketches = buckets.agg(
        *(
            theta_sketch_agg(real_reference(name), _SKETCH_PRECISION).alias(name)
            for name in names
        )
    )
    merged = partial_sketches.agg(
        *(theta_union_agg(name, _SKETCH_PRECISION).alias(name) for name in names)
    )
    pair_exprs = [
        f"""'{gl}', '{swift}', theta_sketch_estimate({gl}), theta_sketch_estimate({swift}),
            theta_sketch_estimate(theta_intersection({gl}, {swift}))"""
        for gl in gl_columns
        for swift in swift_columns
    ]
    output_columns = (
        "gl_column, swift_column, gl_estimate, swift_estimate, shared_estimate"
    )
    return merged.selectExpr(
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS ({output_columns})"
    )


def _with_match_key_hashes(items: DataFrame, is_posting: bool) -> DataFrame:
    """Select one side's items and add ``block``, a hash of amount and currency, and ``keys``, the hashed match keys.

    Keys with a null component can never match and are dropped.
    """
    column_pairs = dict.fromkeys(
        (gl if is_posting else swift, swift)
        for gl, swift in REFERENCE_PAIRINGS.values()
    )
    blocking_key_sql = ", ".join(BLOCKING_KEY)
    hashes_sql = ", ".join(
        f"if({' IS NULL OR '.join([ref, *BLOCKING_KEY])} IS NULL, NULL, xxhash64('{column}', {ref}, {blocking_key_sql}))"
        for ref, column in column_pairs
    )
    side_items = items.filter(IS_GL if is_posting else IS_SWIFT)
    return side_items.selectExpr(
        "*",
        f"xxhash64({blocking_key_sql}) AS block",
        f"array_compact(array({hashes_sql})) AS keys",
    )


def _bloom_positions_sql(key: str) -> str:
    return f"transform(sequence(1, {_BLOOM_HASH_COUNT}), probe -> pmod(xxhash64({key}, probe), {_BLOOM_PAGE_BITS}))"


def line_filter(items: DataFrame) -> DataFrame:
    """Build a Bloom filter of the statement lines' match keys, with a false positive rate of about 0.3%.

    The filter is a table of bitmaps, so it does not have to fit on one machine. It is sharded by amount and currency,
    so all of a posting's keys are looked up in one row. Only a ``shard`` with a very common amount has multiple ``pages``.
    """
    keys = materialize(
        _with_match_key_hashes(items, is_posting=False)
        .selectExpr("block", "explode(keys) AS key")
        .distinct()
    )
    num_shards = keys.count() // _USUAL_KEYS + 1
    sharded = keys.selectExpr(f"pmod(block, {num_shards}L) AS shard", "key")
    page_counts = sharded.groupBy("shard").agg(
        expr(f"ceil(count(1) / {_MOST_KEYS}) AS pages")
    )
    return (
        lookup_join(sharded, materialize_if_large(page_counts), ["shard"])
        .selectExpr("*", "pmod(key, pages) AS page")
        .repartition("shard", "page")
        .selectExpr("*", f"explode({_bloom_positions_sql('key')}) AS bit")
        .groupBy("shard", "page", "pages")
        .agg(
            bitmap_construct_agg("bit").alias("bits"),
            lit(num_shards).cast("bigint").alias("shards"),
        )
    )


def find_unmatchable_postings(items: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return postings that the Bloom filter proves have no matching line under any reference pairing."""
    shard_count_row = bloom_filter.select("shards").first() or [1]
    output_columns = ["gl_id", "account", "currency", "amount"]
    postings = _with_match_key_hashes(
        items.withColumnRenamed("row_id", "gl_id"), is_posting=True
    )
    postings = materialize_if_large(
        postings.selectExpr(
            *output_columns, "keys", f"pmod(block, {shard_count_row[0]}L) AS shard"
        )
    )
    is_bit_set = "bit_get(int(conv(hex(substr(bits, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1"
    might_contain = f"bits IS NOT NULL AND forall({_bloom_positions_sql('key')}, bit -> {is_bit_set})"

    multi_page_shards = materialize_if_large(
        bloom_filter.filter("pages > 1").select("shard", "pages").distinct()
    )
    single_page_postings = lookup_join(
        postings, multi_page_shards, ["shard"], "left_anti"
    )
    posting_probes = lookup_join(
        single_page_postings,
        bloom_filter.filter("pages = 1").select("shard", "bits"),
        ["shard"],
    )
    key_probes = lookup_join(
        postings, multi_page_shards, ["shard"], "inner"
    ).selectExpr("*", "explode_outer(keys) AS key")
    key_probes = lookup_join(
        key_probes.selectExpr("*", "pmod(key, pages) AS page"),
        bloom_filter.drop("pages"),
        ["shard", "page"],
    )
    return (
        posting_probes.filter(f"NOT exists(keys, key -> {might_contain})")
        .select(*output_columns)
        .unionByName(
            key_probes.groupBy(*output_columns)
            .agg(count_where(might_contain).alias("chances"))
            .filter("chances = 0")
            .drop("chances")
        )
    )
