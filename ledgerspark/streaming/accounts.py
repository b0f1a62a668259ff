"""Static account lookups for micro-batches."""

from pyspark.sql import DataFrame

from ledgerspark.operators.legs import explode_posting_legs
from ledgerspark.operators.lookups import AccountLookup
from ledgerspark.operators.skew import fits_broadcast, skew_join
from ledgerspark.sources.scratch import checkpoint_with_count


def prune_account_lookup(postings: DataFrame, lookup: AccountLookup) -> AccountLookup:
    """Filter a lookup to the accounts referenced by a batch of postings.

    A batch references few of a large bank's accounts. Pruning costs one scan of the lookup, whereas
    joining all of it would shuffle it for every batch. A lookup small enough to broadcast is
    returned unchanged.
    """
    if fits_broadcast(lookup.intervals, lookup.rows):
        return lookup
    keys_df, key_count = checkpoint_with_count(
        explode_posting_legs(postings).select("account_rk").distinct()
    )
    return AccountLookup.of(
        skew_join(lookup.intervals, keys_df, ["account_rk"], key_count, "semi")
    )
