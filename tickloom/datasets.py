"""Definitions of the supported datasets. Column names match the vendor feeds."""

from __future__ import annotations

from tickloom.spec import YEAR, Dataset, columns

# Stock index membership intervals. permno is the permanent security identifier; ending is null for current members.
INDEX_MEMBERSHIP = Dataset(
    name="index_membership",
    feed="index_spells",
    schema=columns("permno bigint, start date, ending date"),
    key=("permno", "start"),
)

# Daily stock data: return with and without dividends, closing price (negative for a bid/ask midpoint),
# share volume, shares outstanding in thousands and the cumulative split factor.
STOCK_DAYS = Dataset(
    name="stock_days",
    feed="stock_days",
    schema=columns(
        """permno bigint, date date, ret double, retx double, prc double, vol double, shrout double,
        cfacshr double"""
    ),
    key=("permno", "date"),
    split_by=YEAR,
    first_year=1985,
)

# Distributions by type (distcd): dividend per share, and price and share factors (1 doubles the share count).
DISTRIBUTIONS = Dataset(
    name="distributions",
    feed="stock_events",
    selector={"event": "DIST"},
    schema=columns(
        "permno bigint, date date, distcd smallint, divamt double, facpr double, facshr double"
    ),
    key=("permno", "date", "distcd"),
)

# Delisting events: date, reason code, delisting return and last price.
DELISTINGS = Dataset(
    name="delistings",
    feed="stock_events",
    selector={"event": "DELIST"},
    renames={"date": "dlstdt"},
    schema=columns(
        "permno bigint, dlstdt date, dlstcd smallint, dlret double, dlprc double"
    ),
    key=("permno", "dlstdt"),
)

# Name history, effective from namedt until the security's next record: ticker, company name, codes for exchange,
# share type and industry, and the CUSIP, whose first six characters identify the issuer.
STOCK_NAMES = Dataset(
    name="stock_names",
    feed="stock_names",
    schema=columns(
        """permno bigint, namedt date, ticker string, comnam string, exchcd smallint, shrcd smallint,
        siccd smallint, ncusip string"""
    ),
    key=("permno", "namedt"),
)

# Annual financials per company (gvkey) and reporting format, in millions: income statement from sale to ni, balance
# sheet from at to invt, cash flows from oancf to capx, then shares outstanding and the closing price.
ANNUAL_STATEMENTS = Dataset(
    name="annual_statements",
    feed="fundamentals",
    selector={"freq": "A"},
    schema=columns(
        """gvkey string, datadate date, fyear smallint, indfmt string, sale double, cogs double,
        xsga double, ebitda double, ebit double, nopi double, pi double, ni double, at double, lt double,
        ceq double, dltt double, dlc double, che double, rect double, invt double, oancf double,
        ivncf double, fincf double, capx double, csho double, prcc_f double"""
    ),
    key=("gvkey", "datadate", "indfmt"),
)

# Quarterly versions of the main annual line items, suffixed with q.
QUARTERLY_STATEMENTS = Dataset(
    name="quarterly_statements",
    feed="fundamentals",
    selector={"freq": "Q"},
    schema=columns(
        """gvkey string, datadate date, fyearq smallint, fqtr smallint, indfmt string, saleq double,
        cogsq double, xsgaq double, niq double, atq double, ltq double, ceqq double, oancfq double,
        capxq double, cshoq double, prccq double"""
    ),
    key=("gvkey", "datadate", "indfmt"),
)

# Bond trade reports: CUSIP, execution date and time, par amount, clean price, yield, side, late-report code and status.
# The key excludes side and status, so a trade's latest report overwrites earlier ones; see ``bonds.tape``.
BOND_TRADES = Dataset(
    name="bond_trades",
    feed="bond_trades",
    schema=columns(
        """cusip_id string, trd_exctn_dt date, trd_exctn_tm string, entrd_vol_qt double, rptd_pr double,
        yld_pt double, side string, asof_cd string, trc_st string"""
    ),
    key=("cusip_id", "trd_exctn_dt", "trd_exctn_tm", "entrd_vol_qt", "rptd_pr"),
    split_by=YEAR,
    first_year=2002,
)

# Corporate bond terms. Trades join on cusip, which is not necessarily unique across issues.
BOND_ISSUES = Dataset(
    name="bond_issues",
    feed="bond_issues",
    schema=columns(
        """issue_id string, issuer_id string, cusip string, offering_date date, maturity date,
        coupon double, principal_amt double, sic_code string, bond_type string, security_level string,
        callable string, convertible string, rule_144a string"""
    ),
    key=("issue_id",),
)

# Daily data per Treasury security (kycrspid): yield in percent, clean price, duration, accrued interest, bid, ask,
# maturity and dirty price.
TREASURY_DAYS = Dataset(
    name="treasury_days",
    feed="treasury_days",
    schema=columns(
        """kycrspid string, caldt date, tdyld double, tdprc double, tdduratn double, tdaccint double,
        tdbid double, tdask double, tdmat date, tdnomprc double"""
    ),
    key=("kycrspid", "caldt"),
    split_by=YEAR,
    first_year=1961,
)

# Daily option quotes. A contract is identified by underlying (secid), expiry, call/put flag and strike.
OPTION_QUOTES = Dataset(
    name="option_quotes",
    feed="option_quotes",
    schema=columns(
        """secid bigint, date date, exdate date, cp_flag string, strike_price double, best_bid double,
        best_offer double, volume double, open_interest double, impl_volatility double, delta double,
        gamma double, vega double, theta double"""
    ),
    key=("secid", "date", "exdate", "cp_flag", "strike_price"),
    split_by=YEAR,
    first_year=1996,
)

# The two series definitions are templates for one table per dataset in the series catalog (fx.spot,
# commodities.spot, macro.rates and so on). Only the macro datasets keep their revision history.
SERIES_LATEST = Dataset(
    name="series_latest",
    feed="series_pages",
    selector={"kind": "latest"},
    schema=columns(
        "series_code string, date date, value double, series_name string, category string"
    ),
    key=("series_code", "date"),
    split_by=YEAR,
)

SERIES_VINTAGES = Dataset(
    name="series_vintages",
    feed="series_pages",
    selector={"kind": "vintages"},
    schema=columns(
        """series_code string, date date, value double, series_name string, category string,
        realtime_start date, realtime_end date"""
    ),
    key=("series_code", "date", "realtime_start"),
    split_by=YEAR,
)

SERIES_DATASETS = (SERIES_LATEST, SERIES_VINTAGES)
REVISED_SERIES_PREFIX = "macro."

# Listed in load order. Membership comes first because it determines which securities other jobs process.
DATASETS = {
    dataset.name: dataset
    for dataset in (
        INDEX_MEMBERSHIP,
        STOCK_DAYS,
        DISTRIBUTIONS,
        DELISTINGS,
        STOCK_NAMES,
        ANNUAL_STATEMENTS,
        QUARTERLY_STATEMENTS,
        BOND_TRADES,
        BOND_ISSUES,
        TREASURY_DAYS,
        OPTION_QUOTES,
        SERIES_LATEST,
        SERIES_VINTAGES,
    )
}


def get_dataset(name: str) -> Dataset:
    """Return the named dataset definition, or raise ``ValueError`` listing the valid names."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; choose from {', '.join(DATASETS)}")
    return DATASETS[name]
