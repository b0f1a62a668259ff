"""Graph queries over transfers between accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import network
from ledgerspark.operators.legs import DEBIT
from ledgerspark.queries.common import build_valued_legs
from ledgerspark.sources.ledger import Ledger

_TRANSFERS = """
    transfers as (
        select oper_date, debet_account_rk as payer, credit_account_rk as payee, count(*) as times
        from ft_posting_f
        where oper_date is not null and debet_account_rk != credit_account_rk and debet_amount > 0
        group by all
    )
"""


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's connected component in the posting graph."""
    return network.components(Ledger.from_folder(spark, data_dir).postings)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by funds from unknown accounts, with the earliest date for each."""
    ledger = Ledger.from_folder(spark, data_dir)
    return network.trace_funds(ledger.postings, ledger.accounts)


FUNDS_TRACE_SQL = f"""
    with recursive {_TRANSFERS},
    reached as (
        select payee, oper_date, true as direct
        from transfers where payer not in (select account_rk from md_account_d)
        union
        select t.payee, t.oper_date, false
        from reached r join transfers t on t.payer = r.payee and t.oper_date >= r.oper_date
    )
    select payee as account_rk, min(oper_date) as first_reached, bool_or(direct) as direct
    from reached where payee in (select account_rk from md_account_d) group by all
"""


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the transfer graph."""
    return network.compute_flow_pagerank(build_valued_legs(spark, data_dir, [DEBIT]))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account transfer cycles within a single business day."""
    return network.find_same_day_cycles(Ledger.from_folder(spark, data_dir).postings)


SAME_DAY_CIRCLES_SQL = f"""
    with {_TRANSFERS}
    select a.oper_date, a.payer as first_rk, b.payer as second_rk, c.payer as third_rk,
           a.times + b.times + c.times as transfers
    from transfers a
    join transfers b on b.oper_date = a.oper_date and b.payer = a.payee
    join transfers c on c.oper_date = a.oper_date and c.payer = b.payee and c.payee = a.payer
    where a.payer < a.payee and a.payer < b.payee
"""
