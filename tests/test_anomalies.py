"""Tests for shuffle behavior in posting anomaly scoring."""

import re

from ledgerspark.queries.estimates import posting_anomaly_scores


def test_posting_shuffles_exclude_profile_column(spark, data_dir, as_if_large, capsys):
    posting_anomaly_scores(spark, data_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input .*)", capsys.readouterr().out, re.MULTILINE
    )
    posting_inputs = [columns for columns in shuffle_inputs if "entered_at" in columns]
    assert posting_inputs and not any(
        "profile" in columns for columns in posting_inputs
    )
