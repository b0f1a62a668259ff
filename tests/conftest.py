from tests.support.fixtures import (
    as_if_large,
    data_dir,
    duck,
    spark,
    test_data,
    warehouse,
)

__all__ = ["as_if_large", "data_dir", "duck", "spark", "test_data", "warehouse"]
