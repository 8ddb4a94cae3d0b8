"""Schema definitions for the input tables and the datasets shared between jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``header`` is the column's name in source CSV files, if present. ``text_format`` specifies how
    to parse values when the type alone is not enough. Inputs may omit an ``optional`` column.
    """

    name: str
    type: str = "string"
    header: str | None = None
    optional: bool = False
    text_format: str | None = None

    @property
    def format(self) -> str:
        """The format used to parse this column from source files."""
        return self.text_format or self.type


@dataclass(frozen=True)
class Table:
    """A named table schema.

    ``key`` is the primary key for upserts, and ``partition_by`` lists the Parquet partition columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        """The names of the string columns, in order."""
        return [field.name for field in self.fields if field.type == "string"]

    @property
    def delivered_fields(self) -> list[Field]:
        """The fields that appear in source CSV files."""
        return [field for field in self.fields if field.header]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def fields_of_type(type_name: str, *names: str) -> tuple[Field, ...]:
    """Create a field of the given type for each name."""
    return tuple(Field(name, type_name) for name in names)


# Input tables. Headers match the source system exports exactly.

JOURNAL = Table(
    "journal",
    (
        Field("line_no", "bigint"),
        Field("activity_id", header="Activity ID"),
        Field("geounit", header="Sl Geounit (Code)"),
        Field("start_ts", "timestamp_ntz", "Journal Activity start time"),
        Field("end_ts", "timestamp_ntz", "Journal Activity end time"),
        Field("received_on", "date", optional=True),
    ),
)

TICKETS = Table(
    "tickets",
    (
        Field("ticket_id", header="Field Ticket ID"),
        Field("activity_id", header="Activity ID"),
        Field("geounit", header="Sl Geounit (Code)"),
        Field("country", header="Country Name"),
        Field("job_group", header="Job Group code"),
        Field("job_type", header="Job Type code"),
        Field("billing_account", header="Billing Account"),
        Field("rig_name", header="Rig Name"),
        Field("rig_type", header="Rig type"),
        Field("rig_environment", header="Rig environment"),
        Field("well_name", header="Well Name"),
        Field("well_type", header="Well type"),
        Field("well_environment", header="Well Operating Environment"),
        Field("well_geometry", header="Well Geometry", optional=True),
        Field("booking_status", header="Booking Status", optional=True),
        Field("ticket_status", header="Field Ticket Status", optional=True),
        Field("start_ts", "timestamp_ntz", "Field Ticket Start Date"),
        Field("end_ts", "timestamp_ntz", "Field Ticket End Date"),
        Field("net_value", "double", "Field Ticket USD net value"),
        Field("received_on", "date", optional=True),
    ),
)

LEDGER = Table(
    "ledger",
    (
        Field("ticket_number", header="Field Ticket Number"),
        Field("geounit", header="SL Geounit (Code)"),
        Field("month_date", "date", "Month Date"),
        Field("business_line", header="SL Sub Business Line (Code)"),
        Field("gl_category", header="GL Account Category"),
        Field("revenue", "double", "RPE Revenue"),
        Field("country", optional=True),
        Field("billing_account", optional=True),
        Field("job_type", optional=True),
        Field("gl_account", optional=True),
        Field("cost_center", optional=True),
        Field("currency", optional=True),
    ),
)

CAPACITY = Table(
    "capacity",
    (
        Field("geounit", header="Geounit"),
        Field("year_month", header="YearMonth", text_format="year_month"),
        Field("cell_month", "double", "CellMonth"),
    ),
)

EXPORT_LINES = Table(
    "export_lines",
    (
        *fields_of_type("string", "file_name", "feed"),
        Field("line_no", "bigint"),
        Field("line"),
    ),
)

RAW_TABLES = (TICKETS, JOURNAL, LEDGER, CAPACITY)

# Derived tables read by multiple jobs.

ACTIVITIES = Table(
    "activities",
    (
        *fields_of_type("string", "geounit", "activity_id"),
        Field("operating_days", "bigint"),
        *fields_of_type("timestamp_ntz", "oa_start", "oa_end"),
    ),
    key=("activity_id",),
)

FACT_DIMENSIONS = (
    "geounit",
    "country",
    "job_group",
    "job_type",
    "billing_account",
    "rig_name",
    "rig_type",
    "rig_environment",
    "well_type",
    "well_environment",
)
FACT_KEYS = ("fiscal_month", *FACT_DIMENSIONS)
FACT_KEY_FIELDS = (
    Field("fiscal_month", "date"),
    *fields_of_type("string", *FACT_DIMENSIONS),
)
FACT_MEASURES = (
    "well_count",
    "tickets_revenue",
    "operating_days",
    "operating_cell_month",
)

FACTS = Table(
    "ticket_facts",
    (
        *FACT_KEY_FIELDS,
        Field("well_count", "bigint"),
        *fields_of_type(
            "double", "tickets_revenue", "operating_days", "operating_cell_month"
        ),
    ),
    key=FACT_KEYS,
    partition_by=("fiscal_month",),
)

RECONCILIATION = Table(
    "reconcile_monthly",
    (
        Field("geounit"),
        Field("month_start", "date"),
        *fields_of_type("double", "tickets_revenue", "ledger_revenue"),
    ),
    key=("geounit", "month_start"),
)
