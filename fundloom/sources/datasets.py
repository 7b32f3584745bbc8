"""The data dictionary: columns, keys and load rules of the ten source datasets.

Amounts use Indian units: a lakh is 10^5 and a crore is 10^7.
"""

from dataclasses import dataclass

LINE_NO = "line_no"
SCHEME_CODE = "amfi_code"

# Allowed values for categorical columns.
PLANS = ("Regular", "Direct")
TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption", "Switch")
CITY_TIERS = ("T30", "B30")
GENDERS = ("Male", "Female", "Other")
KYC_STATUSES = ("Verified", "Pending")

# Valid ranges, with inclusive bounds.
EXPENSE_RATIO_RANGE = (0, 2.5)
EXIT_LOAD_RANGE = (0, 5)
RATING_RANGE = (1, 5)
WEIGHT_RANGE = (0, 100)
NON_NEGATIVE_RANGE = (0, None)
NON_POSITIVE_RANGE = (None, 0)


@dataclass(frozen=True)
class Field:
    """A column definition with its cleaned type and warehouse constraints.

    Only `required` rejects nulls. `header` is an alias the column may have in a source file,
    and `default` is the SQL value used when the column is missing from the file.
    """

    name: str
    type: str
    about: str
    required: bool = False
    max_length: int | None = None
    words: tuple[str, ...] = ()
    bounds: tuple[float | None, float | None] = (None, None)
    positive: bool = False
    header: str | None = None
    default: str = "NULL"

    @property
    def raw_type(self) -> str:
        """The type before cleaning. Dates remain strings until they are validated."""
        return "string" if self.type == "date" else self.type


@dataclass(frozen=True)
class Dataset:
    """A source file and its target warehouse table.

    A dataset with a `key` includes `line_no`, the row's position in the source, as the tiebreaker
    for duplicate keys. A `child` dataset has a foreign key to the scheme master on the scheme code.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    child: bool = False
    id_column: str | None = None
    load_times: tuple[str, ...] = ("created_at",)

    @property
    def columns(self) -> list[str]:
        """The data columns, excluding `line_no`."""
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        """The string columns of the raw schema, including dates."""
        return [field.name for field in self.fields if field.raw_type == "string"]

    @property
    def raw_schema(self) -> str:
        """The schema before cleaning, as DDL."""
        line_no_ddl = [f"{LINE_NO} bigint"] if self.key else []
        return ", ".join(
            line_no_ddl + [f"{field.name} {field.raw_type}" for field in self.fields]
        )


_SCHEME_CODE_FIELD = Field(
    SCHEME_CODE, "bigint", "Code that identifies a scheme", required=True
)
_REPORT_MONTH_FIELD = Field(
    "report_month",
    "date",
    "First day of the month reported",
    required=True,
    header="month",
)

FUND_MASTER = Dataset(
    "fund_master",
    (
        _SCHEME_CODE_FIELD,
        Field(
            "fund_house", "string", "Managing company", required=True, max_length=200
        ),
        Field(
            "scheme_name", "string", "Name of the scheme", required=True, max_length=500
        ),
        Field("category", "string", "Asset class", required=True, max_length=100),
        Field(
            "sub_category",
            "string",
            "Mandate within the asset class",
            required=True,
            max_length=100,
        ),
        Field(
            "plan",
            "string",
            "Sold through a distributor or directly",
            required=True,
            words=PLANS,
        ),
        Field("launch_date", "date", "Day the scheme opened"),
        Field(
            "benchmark",
            "string",
            "Index that the scheme is measured against",
            max_length=200,
        ),
        Field(
            "expense_ratio_pct",
            "decimal(5,2)",
            "Yearly fee",
            required=True,
            bounds=EXPENSE_RATIO_RANGE,
        ),
        Field(
            "exit_load_pct",
            "decimal(5,2)",
            "Fee for selling early",
            bounds=EXIT_LOAD_RANGE,
            default="0",
        ),
        Field(
            "min_sip_amount",
            "int",
            "Smallest instalment in rupees",
            required=True,
            positive=True,
        ),
        Field(
            "min_lumpsum_amount",
            "int",
            "Smallest purchase in rupees",
            required=True,
            positive=True,
        ),
        Field("fund_manager", "string", "Person in charge", max_length=300),
        Field(
            "risk_category",
            "string",
            "Declared level of risk",
            required=True,
            max_length=50,
        ),
        Field("sebi_category_code", "string", "The regulator's class", max_length=20),
    ),
    key=(SCHEME_CODE,),
    load_times=("created_at", "updated_at"),
)

NAV_HISTORY = Dataset(
    "nav_history",
    (
        _SCHEME_CODE_FIELD,
        Field("nav_date", "date", "Trading day", required=True, header="date"),
        Field(
            "nav",
            "decimal(12,4)",
            "Price of one unit in rupees",
            required=True,
            positive=True,
        ),
    ),
    key=(SCHEME_CODE, "nav_date"),
    child=True,
    id_column="nav_id",
)

AUM_BY_FUND_HOUSE = Dataset(
    "aum_by_fund_house",
    (
        Field(
            "snapshot_date",
            "date",
            "Quarter end of the snapshot",
            required=True,
            header="date",
        ),
        Field(
            "fund_house", "string", "Managing company", required=True, max_length=200
        ),
        Field("aum_lakh_crore", "decimal(10,4)", "Assets in lakh crore"),
        Field(
            "aum_crore",
            "decimal(14,2)",
            "Assets in crore",
            required=True,
            bounds=NON_NEGATIVE_RANGE,
        ),
        Field("num_schemes", "int", "Schemes on offer", bounds=NON_NEGATIVE_RANGE),
    ),
    key=("snapshot_date", "fund_house"),
    id_column="aum_id",
)

MONTHLY_SIP_INFLOWS = Dataset(
    "monthly_sip_inflows",
    (
        _REPORT_MONTH_FIELD,
        Field(
            "sip_inflow_crore",
            "decimal(12,2)",
            "Instalments paid in",
            required=True,
            bounds=NON_NEGATIVE_RANGE,
        ),
        Field("active_sip_accounts_crore", "decimal(10,4)", "Running purchase plans"),
        Field("new_sip_accounts_lakh", "decimal(10,4)", "Purchase plans opened"),
        Field(
            "sip_aum_lakh_crore", "decimal(10,4)", "Assets held through purchase plans"
        ),
        Field("yoy_growth_pct", "decimal(8,2)", "Published growth on a year before"),
    ),
    key=("report_month",),
)

CATEGORY_INFLOWS = Dataset(
    "category_inflows",
    (
        _REPORT_MONTH_FIELD,
        Field(
            "category",
            "string",
            "The industry's reporting category",
            required=True,
            max_length=100,
        ),
        Field(
            "net_inflow_crore",
            "decimal(12,2)",
            "Purchases less redemptions",
            required=True,
        ),
    ),
    key=("report_month", "category"),
    id_column="inflow_id",
)

INDUSTRY_FOLIO_COUNT = Dataset(
    "industry_folio_count",
    (
        _REPORT_MONTH_FIELD,
        Field(
            "total_folios_crore", "decimal(8,4)", "All investor accounts", required=True
        ),
        Field("equity_folios_crore", "decimal(8,4)", "Accounts in equity schemes"),
        Field("debt_folios_crore", "decimal(8,4)", "Accounts in debt schemes"),
        Field("hybrid_folios_crore", "decimal(8,4)", "Accounts in hybrid schemes"),
        Field("others_folios_crore", "decimal(8,4)", "Accounts in other schemes"),
    ),
    key=("report_month",),
)

SCHEME_PERFORMANCE = Dataset(
    "scheme_performance",
    (
        _SCHEME_CODE_FIELD,
        Field("scheme_name", "string", "Name of the scheme", max_length=500),
        Field("fund_house", "string", "Managing company", max_length=200),
        Field(
            "category",
            "string",
            "What the master calls the sub-category",
            max_length=100,
        ),
        Field(
            "plan", "string", "Sold through a distributor or directly", max_length=50
        ),
        Field("return_1yr_pct", "decimal(8,2)", "Return over one year"),
        Field("return_3yr_pct", "decimal(8,2)", "Yearly return over three years"),
        Field("return_5yr_pct", "decimal(8,2)", "Yearly return over five years"),
        Field(
            "benchmark_3yr_pct",
            "decimal(8,2)",
            "The benchmark's yearly return over three years",
        ),
        Field("alpha", "decimal(8,2)", "Published return beyond the benchmark"),
        Field("beta", "decimal(6,4)", "Sensitivity to the market"),
        Field("sharpe_ratio", "decimal(8,4)", "Return over volatility"),
        Field("sortino_ratio", "decimal(8,4)", "Return over the volatility of losses"),
        Field("std_dev_ann_pct", "decimal(8,2)", "Yearly volatility"),
        Field(
            "max_drawdown_pct",
            "decimal(8,2)",
            "Deepest fall from a peak",
            bounds=NON_POSITIVE_RANGE,
        ),
        Field("aum_crore", "decimal(14,2)", "Assets in crore"),
        Field("expense_ratio_pct", "decimal(5,2)", "Yearly fee"),
        Field("morningstar_rating", "int", "Stars", bounds=RATING_RANGE),
        Field("risk_grade", "string", "The vendor's level of risk", max_length=50),
    ),
    key=(SCHEME_CODE,),
    child=True,
    load_times=("as_of_date", "created_at"),
)

INVESTOR_TRANSACTIONS = Dataset(
    "investor_transactions",
    (
        Field(
            "investor_id", "string", "Who bought or sold", required=True, max_length=20
        ),
        Field("transaction_date", "date", "Day of the order", required=True),
        _SCHEME_CODE_FIELD,
        Field(
            "transaction_type",
            "string",
            "Kind of order",
            required=True,
            words=TRANSACTION_TYPES,
        ),
        Field(
            "amount_inr",
            "decimal(14,2)",
            "Rupees paid in or out",
            required=True,
            positive=True,
        ),
        Field("state", "string", "The investor's state", max_length=100),
        Field("city", "string", "The investor's city", max_length=100),
        Field(
            "city_tier",
            "string",
            "One of the top 30 cities, or beyond them",
            words=CITY_TIERS,
        ),
        Field("age_group", "string", "The investor's age band", max_length=20),
        Field("gender", "string", "The investor's gender", words=GENDERS),
        Field(
            "annual_income_lakh",
            "decimal(10,2)",
            "Declared income",
            bounds=NON_NEGATIVE_RANGE,
        ),
        Field("payment_mode", "string", "How the order was paid", max_length=50),
        Field(
            "kyc_status", "string", "State of the identity check", words=KYC_STATUSES
        ),
    ),
    child=True,
    id_column="transaction_id",
)

PORTFOLIO_HOLDINGS = Dataset(
    "portfolio_holdings",
    (
        _SCHEME_CODE_FIELD,
        Field(
            "stock_symbol", "string", "Exchange symbol", required=True, max_length=20
        ),
        Field(
            "stock_name", "string", "Name of the company", required=True, max_length=300
        ),
        Field("sector", "string", "The company's line of business", max_length=100),
        Field(
            "weight_pct",
            "decimal(6,2)",
            "Share of the scheme",
            required=True,
            bounds=WEIGHT_RANGE,
        ),
        Field("market_value_cr", "decimal(14,2)", "Value of the position in crore"),
        Field(
            "current_price_inr", "decimal(12,2)", "Price of one share", positive=True
        ),
        Field("portfolio_date", "date", "Day of the disclosure", required=True),
    ),
    key=(SCHEME_CODE, "stock_symbol", "portfolio_date"),
    child=True,
    id_column="holding_id",
)

BENCHMARK_INDICES = Dataset(
    "benchmark_indices",
    (
        Field("index_date", "date", "Trading day", required=True, header="date"),
        Field(
            "index_name", "string", "Name of the index", required=True, max_length=100
        ),
        Field(
            "close_value",
            "decimal(12,4)",
            "Closing level",
            required=True,
            positive=True,
        ),
    ),
    key=("index_date", "index_name"),
    id_column="index_id",
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        FUND_MASTER,
        NAV_HISTORY,
        AUM_BY_FUND_HOUSE,
        MONTHLY_SIP_INFLOWS,
        CATEGORY_INFLOWS,
        INDUSTRY_FOLIO_COUNT,
        SCHEME_PERFORMANCE,
        INVESTOR_TRANSACTIONS,
        PORTFOLIO_HOLDINGS,
        BENCHMARK_INDICES,
    )
}

CHILD_DATASETS = tuple(name for name, dataset in DATASETS.items() if dataset.child)

# Schemas for landed NAV API responses and for requests to recode or delete a scheme.
NAV_FEED_SCHEMA = (
    "fetch_id bigint, amfi_code bigint, scheme_name string, fetched_at timestamp, "
    "http_status int, body string"
)
SCHEME_CHANGES_SCHEMA = "change_id bigint, change_type string, amfi_code bigint, new_amfi_code bigint, requested_at timestamp"
