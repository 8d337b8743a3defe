"""Properties that must hold for any input."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import samples as S
from fleetlens.functions import WHITESPACE
from fleetlens.operators import field as fo
from fleetlens.operators import investment as inv
from fleetlens.operators import sales as sa

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(WHITESPACE[:6]) + list("aBc-1 ")), max_size=8))
dates = st.one_of(st.none(), st.sampled_from(["", " ", "2024-02-29", "2023-02-29", "2024-13-01", " 2024-01-05 ",
                                              "2024-01-05T10:00:00", "05/01/2024", "TBD"]))


@SETTINGS
@given(st.lists(st.tuples(text, text, text, text, dates), min_size=1, max_size=20))
def test_cleaning_matches_python_and_is_idempotent(spark, rows):
    raw = spark.createDataFrame(
        [(s, "v1", c, i, st_, d, D("1.00"), "/f", S.RECEIVED) for s, c, i, st_, d in rows], S.FIELD_UNITS_SCHEMA)
    clean = fo.clean_field_units(raw).collect()
    for (s, c, i, status, _), got in zip(rows, clean):
        assert got.serial_number == (None if s is None else s.strip().upper())
        assert got.customer == ("" if c is None else c).strip()
        assert got.industry == ("Unknown" if i is None else i).strip()
        assert got.is_deployed == (status is not None and status.strip() == "Deployed")
    again = fo.clean_field_units(
        fo.clean_field_units(raw).drop("is_deployed").withColumn("deployed_date", F.col("deployed_date").cast("string"))
    ).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in clean]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Won", "Lost", "won", "Sent", None]),
                          st.sampled_from(["Aerospace", "Marine", "Rail", None]),
                          st.one_of(st.none(), st.integers(0, 9)),
                          st.one_of(st.none(), st.integers(0, 10 ** 6))), max_size=40),
       st.integers(1, 6))
def test_pipeline_does_not_depend_on_partitioning(spark, rows, parts):
    deals = spark.createDataFrame(
        [("c", ind, s, u, None if v is None else D(v), "r", None) for s, ind, u, v in rows], S.DEALS_SCHEMA)
    a = [tuple(r) for r in sa.pipeline_by_status(deals).collect()]
    b = [tuple(r) for r in sa.pipeline_by_status(deals.repartition(parts)).collect()]
    assert a == b
    assert sum(r[2] for r in a) == sum(1 for s, *_ in rows if s in sa.DEFAULT_STATUSES)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(0, 10 ** 6, allow_nan=False)), min_size=18, max_size=18))
def test_last_cumulative_net_is_savings_minus_cost(spark, values):
    sc = spark.createDataFrame([tuple([1] + values)], S.SCENARIOS_SCHEMA)
    kpi = inv.investment_kpis(sc).first()
    last = inv.investment_schedule(sc).filter("year = 5").first()
    if kpi.total_savings is None or kpi.total_cost is None:
        assert kpi.net_benefit is None
    else:
        assert abs(kpi.net_benefit - (kpi.total_savings - kpi.total_cost)) <= 1e-6 * max(1.0, abs(kpi.total_savings))
        assert last.cumulative_net_benefit == kpi.net_benefit


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["Won", "Lost", "Sent"]),
                          st.one_of(st.none(), st.integers(1, 10 ** 5))), min_size=1, max_size=25),
       st.integers(1, 4))
def test_adding_a_unit_leaves_default_revenue_alone(spark, proposals, owner):
    from fleetlens.operators import fleet as fl

    customers = spark.createDataFrame(
        [(i, f"c{i}", "Rail" if i % 2 else "Marine", None, None, None, None, None) for i in range(1, 5)],
        S.CUSTOMERS_SCHEMA)
    units = spark.createDataFrame([(1, "S1", None, None, "Deployed", 1, None, None)], S.UNITS_SCHEMA)
    props = spark.createDataFrame(
        [(i, c, None, status, 1, None if v is None else D(v), None) for i, (c, status, v) in enumerate(proposals)],
        S.PROPOSALS_SCHEMA)
    more = units.unionByName(spark.createDataFrame([(2, "S2", None, None, "Demo", owner, None, None)], S.UNITS_SCHEMA))

    def money(df):
        return {r.industry: (r.total_quoted, r.avg_deal_size) for r in df.collect()}

    assert money(fl.revenue_by_industry(customers, units, props)) == money(fl.revenue_by_industry(customers, more, props))
