"""Reports on fund holdings: concentration within a portfolio and overlap between portfolios."""

from datetime import date

from pyspark.sql import DataFrame

from fundloom.functions.expressions import Number, literal, named_columns
from fundloom.functions.numbers import mean, ratio
from fundloom.operators.frames import (
    with_columns,
    repartition_by_row_count,
    repartition_for_fanout,
    union_by_name,
)
from fundloom.operators.graphs import connected_components
from fundloom.operators.joins import lookup, adaptive_lookup
from fundloom.operators.overlap import OverlapSearch
from fundloom.operators.ranking import add_global_row_number
from fundloom.session import materialize

# Accounts with more schemes than this are treated as pooled and split across tasks to avoid skew.
MOST_SCHEMES_PER_INVESTOR = 1000
# Exploded stock rows hold only a few numbers, so this many count as one row when sizing partitions.
STOCKS_PER_ROW = 4


def sector_concentration(
    positions: DataFrame, funds: DataFrame, on_date: date | None = None
) -> DataFrame:
    """Return the total weight and position count per scheme name, fund house and sector.

    Unless `on_date` selects one disclosure, all are summed, so two disclosures total about 200%.
    """
    by_sector = _filter_by_portfolio_date(positions, on_date).groupBy(
        "amfi_code", "sector"
    )
    return (
        by_sector.agg(*named_columns(weight="sum(weight_pct)", stocks="count(*)"))
        .join(funds, "amfi_code")
        .groupBy("scheme_name", "fund_house", "sector")
        .agg(
            *named_columns(
                sector_weight_pct="CAST(sum(weight) AS decimal(16, 2))",
                stocks_in_sector="sum(stocks)",
            )
        )
    )


def crowded_stocks(
    positions: DataFrame, min_funds: int = 3, on_date: date | None = None
) -> DataFrame:
    """Return stocks held by at least `min_funds` funds, across all disclosures unless `on_date` selects one."""
    by_stock = _filter_by_portfolio_date(positions, on_date).groupBy(
        "stock_symbol", "stock_name", "sector"
    )
    return by_stock.agg(
        *named_columns(
            fund_count="count(DISTINCT amfi_code)",
            avg_weight_pct=mean("weight_pct", 6, 2),
            total_market_value_cr="sum(market_value_cr)",
        )
    ).filter(f"fund_count >= {literal(min_funds)}")


def concentration_breaches(
    positions: DataFrame, stock_limit_pct: Number = 10, sector_limit_pct: Number = 30
) -> DataFrame:
    """Return stocks and sectors that exceed their weight limit within a disclosure, with the excess."""
    breach_keys = ("amfi_code", "portfolio_date", "breach_type", "subject")
    limit_structs = (
        f"struct('stock', stock_symbol AS subject, {literal(stock_limit_pct)}), "
        f"struct('sector', sector AS subject, {literal(sector_limit_pct)})"
    )
    return (
        positions.selectExpr(
            "*", f"inline(array({limit_structs})) AS (breach_type, subject, allowed)"
        )
        .filter(
            "subject IS NOT NULL AND (breach_type = 'sector' OR weight_pct > allowed)"
        )
        .groupBy(*breach_keys, "allowed")
        .agg(*named_columns(weight="sum(weight_pct)"))
        .filter("weight > allowed")
        .selectExpr(
            *breach_keys,
            "CAST(weight AS decimal(16, 2)) AS weight_pct",
            "CAST(weight - allowed AS decimal(16, 2)) AS excess_pct",
        )
    )


def latest_portfolios(positions: DataFrame) -> DataFrame:
    """Return each scheme's positions on its own latest disclosure date."""
    latest_dates = positions.groupBy("amfi_code").agg(
        *named_columns(portfolio_date="max(portfolio_date)")
    )
    return lookup(positions, latest_dates, ["amfi_code", "portfolio_date"])


def stock_exposure(holdings: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each investor's look-through stock exposure from holdings with positive `value_inr`.

    Uses the latest portfolios and returns the total stock value, the value in stocks held through multiple
    schemes, and the largest exposure. Each holding is shuffled as one row, with its portfolio as two numeric
    arrays, and exploded only in the task that aggregates its investor. Pooled accounts are distributed by stock.
    """
    active_holdings = materialize(
        holdings.filter("value_inr > 0").select(
            "investor_id", "amfi_code", "value_inr"
        ),
        "holdings",
    )
    symbols, portfolios = _index_portfolios(positions)
    agg_columns = named_columns(
        scheme_count="count(amfi_code)",
        value_inr="CAST(sum(value_inr) AS decimal(34, 2))",
    )
    accounts = materialize(
        active_holdings.groupBy("investor_id").agg(*agg_columns), "accounts"
    )
    pooled_accounts = accounts.filter(
        f"scheme_count > {MOST_SCHEMES_PER_INVESTOR}"
    ).select("investor_id")
    portfolio_sizes = portfolios.selectExpr("amfi_code", "size(stock) AS stocks")
    holder_counts = (
        active_holdings.groupBy("amfi_code").count().join(portfolio_sizes, "amfi_code")
    )
    (exploded_row_count,) = holder_counts.selectExpr(
        "coalesce(sum(count * stocks), 0)"
    ).first()

    def join_portfolios(how: str) -> DataFrame:
        return adaptive_lookup(
            adaptive_lookup(active_holdings, pooled_accounts, ["investor_id"], how),
            portfolios,
            ["amfi_code"],
        )

    subsets = [
        repartition_by_row_count(
            join_portfolios("left_anti"),
            exploded_row_count // STOCKS_PER_ROW,
            "investor_id",
        )
    ]
    if not pooled_accounts.isEmpty():
        subsets.append(
            repartition_for_fanout(join_portfolios("left_semi"), "amfi_code")
        )
    exposures = lookup(
        union_by_name(map(_aggregate_stock_exposure, subsets)), symbols, ["stock"]
    )
    return accounts.join(exposures, "investor_id", "left").selectExpr(
        *accounts.columns,
        "coalesce(stock_count, 0) AS stock_count",
        "CAST(coalesce(all_paise, 0) * 0.01 AS decimal(34, 2)) AS stock_value_inr",
        "CAST(coalesce(overlap_paise, 0) * 0.01 AS decimal(34, 2)) AS overlap_value_inr",
        "stock_symbol AS top_symbol",
        f"{ratio('top_paise', 'value_inr', 5, 2)} AS top_pct",
    )


def _index_portfolios(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return symbols indexed in sort order as `stock`, and each scheme's `stock` and `weight_pct` arrays."""
    weights = (
        latest_portfolios(positions)
        .filter("weight_pct > 0")
        .select("amfi_code", "stock_symbol", "weight_pct")
    )
    weights = materialize(weights, "weights")
    symbols = add_global_row_number(
        weights.select("stock_symbol").distinct(), ["stock_symbol"]
    )
    symbols = materialize(
        symbols.selectExpr("stock_symbol", "int(place) AS stock"), "symbols"
    )
    by_scheme = lookup(weights, symbols, ["stock_symbol"]).groupBy("amfi_code")
    portfolios = by_scheme.agg(
        *named_columns(lines="collect_list(struct(stock, weight_pct))")
    )
    return symbols, materialize(
        portfolios.select("amfi_code", "lines.stock", "lines.weight_pct"), "portfolios"
    )


def _aggregate_stock_exposure(holdings: DataFrame) -> DataFrame:
    """Aggregate exposure per investor from holdings joined to their portfolios, and identify the top `stock`."""
    exploded = holdings.selectExpr(
        "investor_id", "value_inr", "inline(arrays_zip(stock, weight_pct))"
    )
    # Multiplying rupees by a percentage gives paise (1/100 of a rupee).
    exposures = exploded.groupBy("investor_id", "stock").agg(
        *named_columns(paise="sum(value_inr * weight_pct)", schemes="count(*)")
    )
    return exposures.groupBy("investor_id").agg(
        *named_columns(
            stock_count="count(*)",
            all_paise="sum(paise)",
            overlap_paise="sum(paise) FILTER (WHERE schemes > 1)",
            stock="min_by(stock, struct(-paise, stock))",
            top_paise="max(paise)",
        )
    )


def portfolio_overlap_pairs(
    positions: DataFrame, min_overlap_pct: Number = 50
) -> DataFrame:
    """Return all pairs of schemes whose latest portfolios overlap by at least `min_overlap_pct`.

    Overlap is the sum of the smaller of the two weights for each shared stock.
    """
    pairs = _build_overlap_search(positions, min_overlap_pct).pairs()
    return pairs.selectExpr(
        "a AS code_a",
        "b AS code_b",
        "overlap AS overlap_pct",
        "shared AS shared_stocks",
    )


def overlap_fund_clusters(
    positions: DataFrame, min_overlap_pct: Number = 50
) -> DataFrame:
    """Cluster schemes into connected components by portfolio overlap, each labeled with its lowest scheme code."""
    search = _build_overlap_search(positions, min_overlap_pct)
    components = connected_components(search.links()).toDF("owner", "component")
    members = search.owners.join(components, "owner", "left").selectExpr(
        "owner AS amfi_code", "coalesce(component, owner) AS cluster_code"
    )
    cluster_sizes = members.groupBy("cluster_code").agg(
        *named_columns(cluster_size="count(*)")
    )
    return lookup(members, cluster_sizes, ["cluster_code"]).selectExpr(
        "amfi_code", "cluster_code", "cluster_size"
    )


def _build_overlap_search(
    positions: DataFrame, min_overlap_pct: Number
) -> OverlapSearch:
    weighted_sets = latest_portfolios(positions).selectExpr(
        "amfi_code AS owner", "stock_symbol AS item", "weight_pct AS weight"
    )
    return OverlapSearch(materialize(weighted_sets, "portfolios"), min_overlap_pct)


def _filter_by_portfolio_date(positions: DataFrame, on_date: date | None) -> DataFrame:
    return (
        positions.filter(f"portfolio_date = {literal(on_date)}")
        if on_date
        else positions
    )
