"""Multi-year investment model for an automation purchase, over a table of scenarios.

Each scenario row holds 18 inputs (investment, manual process, automated process). Every
result of the model depends on one scenario only, so the whole model is a narrow,
map-only transformation: each scenario's lines are computed for every year as columns of
its own row (running totals are additions in year order), and the rows are exploded into
years only at the end. There is no shuffle, whatever the number of scenarios.

The projections are written as SQL expressions: a model of 13 lines over several years
has hundreds of terms, and one ``selectExpr`` builds them in a single call.

Formulas follow the row labels of the legacy spreadsheet model, whose own formulas
read two inputs swapped and reference some rows one too high; ``as_written=True``
reproduces those numbers for comparison.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COST_LINES = ["purchase_price", "installation", "training", "annual_maintenance", "annual_consumables"]
ONE_OFF_LINES = {"purchase_price", "installation", "training"}
SAVINGS_LINES = ["labour_savings", "rework_savings", "injury_savings", "total_savings"]
NET_LINES = ["net_benefit", "cumulative_net_benefit", "roi"]

# The statement's thirteen line items, in order, with their sections.
STATEMENT_LINES = (
    [("costs", c) for c in COST_LINES + ["total_cost"]]
    + [("savings", c) for c in SAVINGS_LINES]
    + [("net", c) for c in NET_LINES]
)


# Steps that find an internal rate of return; a handful do for usual horizons.
NEWTON_STEPS = 60


def _check_horizon(horizon: int) -> int:
    horizon = int(horizon)
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    return horizon


def cost_line_sql(name: str, year: int) -> str:
    """One cost line in ``year``: one-off lines fall in year 1 only, the rest every year."""
    if name in ONE_OFF_LINES and year != 1:
        return "0.0D"
    return name


def total_cost_sql(year: int) -> str:
    """Sum of the five cost lines in ``year``, left to right (NULL if an applying line is)."""
    return " + ".join(cost_line_sql(name, year) for name in COST_LINES)


def savings_sql(as_written: bool = False) -> dict[str, str]:
    """Yearly savings lines (equal in every year) as SQL expressions.

    By label: labour = (workers - operators) x wage x hours x days; rework = (manual rate
    - automated rate) x rework cost x jobs; injury = incidents x injury cost; total = all
    three. As written: labour reads the automated rework rate and rework reads the
    operator count, and the total leaves out injury.
    """
    labour_offset = "automated_rework_rate" if as_written else "operators"
    rework_offset = "operators" if as_written else "automated_rework_rate"
    labour = f"(workers - {labour_offset}) * hourly_wage * hours_per_day * days_per_year"
    rework = f"(manual_rework_rate - {rework_offset}) * rework_cost * jobs_per_year"
    injury = "injuries_per_year * injury_cost"
    total = f"({labour}) + ({rework})" if as_written else f"({labour}) + ({rework}) + ({injury})"
    return {"labour_savings": labour, "rework_savings": rework, "injury_savings": injury, "total_savings": total}


def _ratio_sql(numerator: str, denominator: str) -> str:
    """``numerator / denominator``; NULL when the denominator is 0 or NULL."""
    return f"CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator} END"


def _yearly(scenarios: DataFrame, horizon: int, as_written: bool = False) -> DataFrame:
    """One row per scenario with every line of every year as its own column.

    Columns are named ``<line>__<year>``. The year-1 and later-year costs and the
    savings lines are computed once; year ``y``'s running total is the year-order sum
    of the net benefits of years 1..y.
    """
    h = _check_horizon(horizon)
    sav = savings_sql(as_written)
    base = scenarios.selectExpr(
        "scenario_id", "workers", "operators", "automated_rework_rate", *COST_LINES,
        *[f"{expr} AS {name}__s" for name, expr in sav.items()],
        f"{total_cost_sql(1)} AS _cost_first",
        f"{total_cost_sql(2)} AS _cost_later",
    )
    benefit = "injury_savings__s" if as_written else "total_savings__s"
    exprs = ["scenario_id", "workers", "operators", "automated_rework_rate"]
    for y in range(1, h + 1):
        cost = "_cost_first" if y == 1 else "_cost_later"
        exprs += [f"CAST({cost_line_sql(name, y)} AS DOUBLE) AS {name}__{y}" for name in COST_LINES]
        exprs.append(f"{cost} AS total_cost__{y}")
        exprs += [f"{name}__s AS {name}__{y}" for name in SAVINGS_LINES]
        exprs.append(f"{benefit} - {cost} AS net_benefit__{y}")
        exprs.append(f"{_ratio_sql(benefit, cost)} AS roi__{y}")
    yearly = base.selectExpr(*exprs)
    running = []
    for y in range(1, h + 1):
        if as_written:
            running.append(f"0.0D AS cumulative_net_benefit__{y}")
        else:
            terms = " + ".join(f"net_benefit__{i}" for i in range(1, y + 1))
            running.append(f"0.0D + {terms} AS cumulative_net_benefit__{y}")
    return yearly.selectExpr("*", *running)


def _explode_years(yearly: DataFrame, horizon: int, lines: list[str]) -> DataFrame:
    structs = ", ".join(
        "named_struct('year', {y}, {fields})".format(
            y=y, fields=", ".join(f"'{c}', CAST({c}__{y} AS DOUBLE)" for c in lines)
        )
        for y in range(1, horizon + 1)
    )
    return yearly.selectExpr("scenario_id", f"inline(array({structs}))")


def cost_schedule(scenarios: DataFrame, horizon: int = 5) -> DataFrame:
    """One row per scenario and year with the five cost lines and their total."""
    h = _check_horizon(horizon)
    return _explode_years(_yearly(scenarios, h), h, COST_LINES + ["total_cost"])


def savings_schedule(scenarios: DataFrame, horizon: int = 5, as_written: bool = False) -> DataFrame:
    """One row per scenario and year with the savings lines (equal every year)."""
    h = _check_horizon(horizon)
    return _explode_years(_yearly(scenarios, h, as_written), h, SAVINGS_LINES)


def investment_schedule(scenarios: DataFrame, horizon: int = 5, as_written: bool = False) -> DataFrame:
    """Yearly cost, savings, net benefit, cumulative net benefit and gross ROI per scenario.

    ``as_written=True`` adds the three savings lines and follows the workbook's formulas.
    """
    h = _check_horizon(horizon)
    cols = ["total_cost"]
    if as_written:
        cols += ["labour_savings", "rework_savings", "injury_savings"]
    cols += ["total_savings", "net_benefit", "cumulative_net_benefit", "roi"]
    return _explode_years(_yearly(scenarios, h, as_written), h, cols)


def investment_kpis(scenarios: DataFrame, horizon: int = 5, as_written: bool = False) -> DataFrame:
    """Six KPIs per scenario, one row each.

    Total cost and savings over the horizon (as written, savings are the injury line);
    net benefit (the final cumulative net, or as written the last year's net); payback =
    year-1 cost / year-1 savings; the mean of the yearly ROIs that are not NULL (as
    written, the mean of the cumulative column, 0); headcount reduction.
    """
    h = _check_horizon(horizon)
    years = range(1, h + 1)

    def in_order(line: str) -> str:
        return "0.0D + " + " + ".join(f"{line}__{y}" for y in years)

    if as_written:
        savings_total = in_order("injury_savings")
        net = f"net_benefit__{h}"
        payback = _ratio_sql("total_cost__1", "injury_savings__1")
        mean_roi = "0.0D"
        headcount = "workers - automated_rework_rate"
    else:
        savings_total = in_order("total_savings")
        net = f"cumulative_net_benefit__{h}"
        payback = _ratio_sql("total_cost__1", "total_savings__1")
        roi_sum = "0.0D + " + " + ".join(f"coalesce(roi__{y}, 0.0D)" for y in years)
        roi_n = " + ".join(f"CASE WHEN roi__{y} IS NOT NULL THEN 1 ELSE 0 END" for y in years)
        mean_roi = f"CASE WHEN ({roi_n}) > 0 THEN ({roi_sum}) / ({roi_n}) END"
        headcount = "workers - operators"
    return _yearly(scenarios, h, as_written).selectExpr(
        "scenario_id",
        f"CAST({in_order('total_cost')} AS DOUBLE) AS total_cost",
        f"CAST({savings_total} AS DOUBLE) AS total_savings",
        f"CAST({net} AS DOUBLE) AS net_benefit",
        f"CAST({payback} AS DOUBLE) AS payback_years",
        f"CAST({mean_roi} AS DOUBLE) AS mean_roi",
        f"CAST({headcount} AS DOUBLE) AS headcount_reduction",
    )


def investment_statement(scenarios: DataFrame, horizon: int = 5) -> DataFrame:
    """The schedule as a statement: thirteen ordered line items, one column per year.

    Built per scenario row as an array of thirteen line structs that is exploded, so the
    pivot needs no shuffle.
    """
    h = _check_horizon(horizon)
    items = ", ".join(
        "named_struct('line_no', {n}, 'section', '{section}', 'line_item', '{name}', {years})".format(
            n=i, section=section, name=name,
            years=", ".join(f"'year_{y}', CAST({name}__{y} AS DOUBLE)" for y in range(1, h + 1)),
        )
        for i, (section, name) in enumerate(STATEMENT_LINES, start=1)
    )
    return _yearly(scenarios, h).selectExpr("scenario_id", f"inline(array({items}))")


# The inputs that the model reads, as columns of a scenario.
MODEL_INPUTS = COST_LINES + [
    "workers", "operators", "hourly_wage", "hours_per_day", "days_per_year", "manual_rework_rate",
    "automated_rework_rate", "rework_cost", "jobs_per_year", "injuries_per_year", "injury_cost",
]


def investment_sensitivity(scenarios: DataFrame, percent: float = 10, horizon: int = 5) -> DataFrame:
    """How far each input moves a scenario's net benefit over the horizon: one row per scenario and input.

    Each input in turn is lowered and raised by ``percent`` of its own value, the others stay.
    ``swing`` is the difference, negative when raising the input hurts. A scenario with a NULL
    input has no values. The model is evaluated for every changed input inside the scenario's
    row, without a shuffle.
    """
    h = _check_horizon(horizon)
    first, later, savings = f"({total_cost_sql(1)})", f"({total_cost_sql(2)})", f"({savings_sql()['total_savings']})"

    def changed(sql: str, name: str, factor: float) -> str:
        return re.sub(rf"\b{name}\b", f"({name} * {factor!r}D)", sql)

    # Savings and costs after each change, then the net benefits added up in the order of the years.
    sides = {"low": 1 - percent / 100, "high": 1 + percent / 100}
    parts, rows = [], []
    for i, name in enumerate(MODEL_INPUTS):
        for side, factor in sides.items():
            parts += [f"{changed(sql, name, factor)} AS {part}_{side}_{i}"
                      for part, sql in (("savings", savings), ("first", first), ("later", later))]
        net = {side: " + ".join([f"(savings_{side}_{i} - first_{side}_{i})"] + [f"(savings_{side}_{i} - later_{side}_{i})"] * (h - 1))
               for side in sides}
        rows.append(f"named_struct('input', '{name}', 'low_net_benefit', {net['low']}, 'high_net_benefit', {net['high']})")
    return (
        scenarios.selectExpr("scenario_id", *parts).selectExpr("scenario_id", f"inline(array({', '.join(rows)}))")
        .selectExpr("*", "high_net_benefit - low_net_benefit AS swing")
    )


def best_scenarios(scenarios: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` scenarios with the largest five-year net benefit (ties: smaller id).

    A distributed top-k: each task keeps its best ``k`` rows before the final merge.
    """
    top = (
        investment_kpis(scenarios)
        .filter(F.col("net_benefit").isNotNull())
        .orderBy(F.desc("net_benefit"), F.asc("scenario_id"))
        .limit(int(k))
    )
    # The window covers the k rows kept, never the whole table.
    rank = F.row_number().over(Window.orderBy(F.desc("net_benefit"), F.asc("scenario_id")))
    return top.select(
        rank.cast("int").alias("rank"), "scenario_id", "net_benefit", "total_cost",
        "total_savings", "payback_years",
    ).orderBy("rank")


def investment_returns(scenarios: DataFrame, discount_rate: float = 0.1, horizon: int = 5) -> DataFrame:
    """Net present value, internal rate of return and discounted payback, one row per scenario.

    One-off costs are paid at the start; savings less running costs come in at the end of every
    year. The internal rate of return makes the net present value 0. It exists if both outlay and
    yearly flow are positive and is found by Newton's method on the yearly discount factor: the
    discounted sum is convex in it, so steps from an upper bound never overshoot. ``payback_years``
    is the year by whose end the discounted flows cover the outlay; 0 if there is none to cover,
    NULL if that takes longer than the horizon. Everything happens inside the scenario's row.
    """
    h = _check_horizon(horizon)
    if discount_rate <= -1:
        raise ValueError(f"discount_rate must be above -1, got {discount_rate}")
    flows = scenarios.selectExpr(
        "scenario_id", "purchase_price + installation + training AS outlay",
        f"({savings_sql()['total_savings']}) - annual_maintenance - annual_consumables AS flow")

    def discounted(years: int) -> str:
        return " + ".join(f"flow / {(1 + discount_rate) ** year!r}D" for year in range(1, years + 1))

    # v + v^2 + ... + v^h and its derivative, written as nested products.
    total, slope = "1.0D", f"{float(h)}D"
    for power in range(h - 1, 0, -1):
        total, slope = f"(1.0D + v * {total})", f"({float(power)}D + v * {slope})"
    step = f"v - (v * {total} - outlay / flow) / {slope}"
    factor = f"aggregate(sequence(1, {NEWTON_STEPS}), least(outlay / flow, power(outlay / flow, 1.0D / {h})), (v, i) -> {step})"
    paid = " ".join(f"WHEN {discounted(year)} >= outlay THEN {year}" for year in range(1, h + 1))
    return flows.selectExpr(
        "scenario_id", f"{discounted(h)} - outlay AS npv",
        f"CASE WHEN outlay > 0 AND flow > 0 THEN 1 / ({factor}) - 1 END AS irr",
        f"CASE WHEN outlay IS NULL OR flow IS NULL THEN NULL WHEN outlay <= 0 THEN 0 {paid} END AS payback_years")
