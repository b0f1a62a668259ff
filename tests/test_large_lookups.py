"""Tests for lookup tables whose size Spark underestimates."""

from ledgerspark.operators.lookups import AccountLookup
from ledgerspark.schemas import POSTINGS
from ledgerspark.session import settings
from ledgerspark.streaming.postings import with_validation_outcome
from tests.support.frames import assert_same_rows, create_df, jan


def test_account_lookup_above_threshold_is_not_broadcast(spark, capsys):
    intervals = spark.range(1).selectExpr(
        "explode(sequence(id, 9999)) as account_rk",
        "date'2018-01-01' as valid_from",
        "date'2018-01-02' as valid_to",
        "1 as sign",
    )
    postings = create_df(spark, POSTINGS, [(jan(2), 1, 2, 3, 3), (jan(3), 1, 2, 3, 3)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        outcomes = with_validation_outcome(
            postings, AccountLookup.of(intervals)
        ).select("outcome")
        assert_same_rows(outcomes, [("accepted",), ("not_in_force",)])
        outcomes.explain()
    assert "Broadcast" not in capsys.readouterr().out
