"""Column builders for the nine funnel and money metrics.

Every event row is scored by three rule families, all over NULL-as-zero inputs:

* requests: ``requestmode = 1`` is an original request; it is also effective
  when ``processnode <> 1``, and an ad request when ``processnode`` is neither
  1 nor 2 (so stage 0 and unknown stages count as the deepest stage);
* exposure: with ``iseffective = 1``, ``requestmode`` 2 or 3 is an impression
  and 3 is also a click;
* auction: a bid is ``iseffective = isbilling = isbid = 1``; a win is a bid with
  ``iswin = 1`` and ``adorderid = 1``. Spend and cost are ``winprice / 1000`` and
  ``adpayment / 1000`` on wins.

A bid whose ``iswin`` is neither 0 nor 1, or that won for an order other than
1, has no defined outcome. By default it fails the job with a clear message,
because guessing would misstate money; ``on_undefined="bid_only"`` counts it as
a bid without a win instead.

Money is summed exactly: the nearest whole number of micro-units (6 decimal
places) of each price is split into a high and a low 20-bit part, and both
parts are summed as ``bigint``, which hash aggregation updates in place. The
group total is recombined once, exactly, and divided by 1000 once, so it does
not depend on row order or partitioning. What a price has beyond 6 decimals is
summed as a double beside it, and so are non-finite prices and those of 10
million or more, whole: nothing is dropped, and NaN and infinity propagate as
in a double sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_METRICS = [
    "original_requests",
    "effective_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
]
MONEY_METRICS = ["ad_spend", "ad_cost"]
METRIC_COLUMNS = COUNT_METRICS + MONEY_METRICS

# Columns the metric rules read; a report scans only these plus its keys.
METRIC_INPUTS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]

ON_UNDEFINED = ("error", "bid_only")

# Prices below this magnitude are summed in micro-units.
_EXACT_PRICE_LIMIT = 1e7
_MICRO = 1_000_000
# Micro-units are split at this bit: each part stays small enough that a group
# of up to about 10^12 rows sums without overflowing a bigint.
_SPLIT_BITS = 20


def num(name: str) -> Column:
    """An integer input with NULL read as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def price(name: str) -> Column:
    """A double input with NULL read as 0.0."""
    return F.coalesce(F.col(name), F.lit(0.0))


def request_flags() -> dict[str, Column]:
    """Boolean original, effective and ad request flags of a row."""
    mode, node = num("requestmode"), num("processnode")
    original = mode == 1
    return {
        "original_requests": original,
        "effective_requests": original & (node != 1),
        "ad_requests": original & ~node.isin(1, 2),
    }


def exposure_flags() -> dict[str, Column]:
    """Boolean impression and click flags of a row; a click is also an impression."""
    mode, effective = num("requestmode"), num("iseffective") == 1
    return {
        "impressions": effective & mode.isin(2, 3),
        "clicks": effective & (mode == 3),
    }


def is_bid() -> Column:
    """A bid: effective, billable and bid placed, NULL read as 0."""
    return (num("iseffective") == 1) & (num("isbilling") == 1) & (num("isbid") == 1)


def is_undefined_auction() -> Column:
    """A bid whose win flag is not 0 or 1, or that won for an order other than 1."""
    win, order = num("iswin"), num("adorderid")
    return is_bid() & (~win.isin(0, 1) | ((win == 1) & (order != 1)))


def _guard(flag: Column, on_undefined: str) -> Column:
    if on_undefined not in ON_UNDEFINED:
        raise ValueError(f"on_undefined must be one of {ON_UNDEFINED}, got {on_undefined!r}")
    if on_undefined == "bid_only":
        return flag
    message = F.concat(
        F.lit("undefined auction outcome: a bid with iswin="),
        F.coalesce(F.col("iswin").cast("string"), F.lit("NULL")),
        F.lit(" and adorderid="),
        F.coalesce(F.col("adorderid").cast("string"), F.lit("NULL")),
        F.lit(" has no defined win or loss"),
    )
    return F.when(is_undefined_auction(), F.raise_error(message)).otherwise(flag)


def auction_flags(on_undefined: str = "error") -> dict[str, Column]:
    """Boolean bid and win flags; both fail on an undefined auction by default."""
    bid = is_bid()
    win = bid & (num("iswin") == 1) & (num("adorderid") == 1)
    return {"bids": _guard(bid, on_undefined), "wins": _guard(win, on_undefined)}


def metric_flags(on_undefined: str = "error") -> dict[str, Column]:
    """The seven count flags of a row, in report order."""
    return {**request_flags(), **exposure_flags(), **auction_flags(on_undefined)}


def row_metrics(on_undefined: str = "error") -> list[Column]:
    """The nine metrics of a single row: seven 0/1 ints, then spend and cost."""
    flags = metric_flags(on_undefined)
    win = flags["wins"]
    counts = [F.when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()]
    money = [
        F.when(win, price("winprice") / 1000).otherwise(F.lit(0.0)).alias("ad_spend"),
        F.when(win, price("adpayment") / 1000).otherwise(F.lit(0.0)).alias("ad_cost"),
    ]
    return counts + money


def _micro_parts(p: Column, take: Column) -> tuple[Column, Column, Column]:
    """High and low micro-unit parts of ordinary prices, and what they leave over, where ``take`` holds."""
    exact = F.abs(p) < _EXACT_PRICE_LIMIT
    micro = F.floor(p * _MICRO + 0.5)
    high = F.shiftright(micro, _SPLIT_BITS)
    low = micro - F.shiftleft(high, _SPLIT_BITS)
    return (
        F.when(take & exact, high),
        F.when(take & exact, low),
        F.when(take, F.when(exact, p - micro / _MICRO).otherwise(p)),
    )


def _money_total(high_sum: Column, low_sum: Column, other_sum: Column) -> Column:
    """``(sum of prices) / 1000`` from the summed parts, recombined exactly."""
    micro = F.coalesce(high_sum, F.lit(0)).cast("decimal(38,0)") * F.lit(1 << _SPLIT_BITS) + F.coalesce(
        low_sum, F.lit(0)
    )
    return (micro.cast("double") / _MICRO + F.coalesce(other_sum, F.lit(0.0))) / 1000


def money_sum(price_column: str, win: Column) -> Column:
    """Exact sum of ``price / 1000`` over rows where ``win`` holds, as a double."""
    high, low, other = _micro_parts(price(price_column), win)
    return _money_total(F.sum(high), F.sum(low), F.sum(other))


# Names of the per-row scored columns that :func:`scored_columns` adds.
_SCORED = {name: f"_m_{name}" for name in COUNT_METRICS}
_MONEY_PARTS = {
    "ad_spend": ("winprice", "_m_spend"),
    "ad_cost": ("adpayment", "_m_cost"),
}
SCORED_COLUMNS = list(_SCORED.values()) + [
    f"{prefix}_{part}" for _, prefix in _MONEY_PARTS.values() for part in ("high", "low", "other")
]


def scored_columns(on_undefined: str = "error") -> list[Column]:
    """Per-row metric inputs, computed once per row: seven flags and the win price parts.

    Select these beside the keys, then aggregate with :func:`scored_aggregates`;
    every rule (and the undefined-auction check) is then evaluated once per row
    before the aggregation.
    """
    flags = metric_flags(on_undefined)
    win = flags["wins"]
    cols = [flag.alias(_SCORED[name]) for name, flag in flags.items()]
    for price_column, prefix in _MONEY_PARTS.values():
        high, low, other = _micro_parts(price(price_column), win)
        cols += [high.alias(f"{prefix}_high"), low.alias(f"{prefix}_low"), other.alias(f"{prefix}_other")]
    return cols


def scored_aggregates() -> list[Column]:
    """The nine metric aggregates over :func:`scored_columns`, aliased and in report order."""
    counts = [F.count_if(F.col(_SCORED[name])).alias(name) for name in COUNT_METRICS]
    money = [
        _money_total(F.sum(f"{prefix}_high"), F.sum(f"{prefix}_low"), F.sum(f"{prefix}_other")).alias(name)
        for name, (_, prefix) in _MONEY_PARTS.items()
    ]
    return counts + money


def metric_aggregates(on_undefined: str = "error") -> list[Column]:
    """The nine metric aggregates, aliased and in report order.

    Use them in one ``agg`` so that all nine come from a single pass with
    partial aggregation before the shuffle.
    """
    flags = metric_flags(on_undefined)
    counts = [F.count_if(flag).alias(name) for name, flag in flags.items()]
    win = flags["wins"]
    return counts + [
        money_sum("winprice", win).alias("ad_spend"),
        money_sum("adpayment", win).alias("ad_cost"),
    ]
