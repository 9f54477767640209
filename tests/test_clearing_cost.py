"""Test that each clearing pass scans only the items it processes. All payment data is synthetic."""

from tallymark.frames import create_small_dataframe
from tallymark.plans import clearing
from tallymark.storage import children, materialize_split, working_tables
from tests.support import make_table_df, count_input_file_rows


def test_passes_do_not_scan_cleared_items(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_passes = clearing._passes
    scanned_row_counts = []

    def spy_on_first_passes(reviews):
        def make_spy(matcher):
            return lambda items: scanned_row_counts.append(
                count_input_file_rows(items)
            ) or matcher(items)

        passes = list(original_passes(reviews))
        return (
            [(name, make_spy(matcher)) for name, matcher in passes[:3]]
            if reviews.sparkSession is session
            else passes
        )

    monkeypatch.setattr(clearing, "_passes", spy_on_first_passes)
    postings = [("1", "T1"), ("2", "T2"), ("3", "T3"), ("-3", "T3"), (None, None)]
    lines = [("1", "T1"), ("2.5", "X2")]
    result = clearing.run_clearing(
        make_table_df(
            session,
            "gl_feed",
            [
                {"entity_id": "E", "cash_amt": amount, "trans_num": ref}
                for amount, ref in postings
            ],
        ),
        make_table_df(
            session,
            "swift_feed",
            [
                {"nostro_account": "A", "amount": amount, "transaction_ref": ref}
                for amount, ref in lines
            ],
        ),
        make_table_df(
            session,
            "account_mapping",
            [{"entity_id": "E", "account_number": "A", "account_currency": "USD"}],
        ),
        make_table_df(
            session,
            "match_reviews",
            [{"review_id": 1, "gl_id": 2, "swift_id": 2, "accepted": True}] * 2,
        ),
        str(tmp_path),
    )
    expected = {
        "Rule 1": 2,
        "manual_match_merge": 2,
        "reversal_pairs": 2,
        "Unmatched": 1,
    }
    assert dict(result.groupBy("cleared_by").count().collect()) == expected
    assert scanned_row_counts == [5, 3, 1]


def test_materialize_split_preserves_nulls_and_duplicates_and_allows_empty_partitions(
    spark,
):
    session = spark.newSession()
    df = create_small_dataframe(session, [(1,), (1,), (2,), (None,)], "n int")
    with working_tables():
        paths = [
            *materialize_split(df, "n = 1"),
            *materialize_split(df, "n > 2"),
            *materialize_split(df.limit(0), "n = 1"),
        ]
        assert [
            session.read.schema(df.schema).parquet(path).count() for path in paths
        ] == [2, 2, 0, 4, 0, 0]
    assert not any(children(session, path) for path in paths)
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
