"""Test that operators recover from repeated shuffle output loss, as after executor failures."""

from fractions import Fraction
from random import Random

from ledgerspark.llm.jaccard_join import cluster_near_duplicates
from ledgerspark.llm.suffix_dedup import remove_duplicate_passages
from tests.llm import test_jaccard_join, test_suffix_dedup
from tests.llm.corpora import assert_same_nested_rows, documents
from tests.test_lost_work import losses

__all__ = ["losses"]


def test_results_are_correct_after_shuffle_output_loss(spark, tmp_path, losses):
    rows = list(
        enumerate(
            map(" ".join, test_jaccard_join.generate_near_duplicates(Random(6), 200))
        )
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents"))
    docs_df = spark.read.parquet(str(tmp_path / "documents"))
    expected_clusters = test_jaccard_join.reference_jaccard_clusters(
        rows, 5, Fraction(4, 5)
    )
    assert_same_nested_rows(
        cluster_near_duplicates(docs_df).drop("is_first"), expected_clusters
    )
    assert_same_nested_rows(
        remove_duplicate_passages(docs_df),
        test_suffix_dedup.reference_suffix_dedup(rows, 50).values(),
    )
    assert losses
