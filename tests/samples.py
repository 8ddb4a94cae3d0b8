"""Small input tables. All names, IDs and amounts are synthetic, and invalid data is intentional."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rigtally.schemas import CAPACITY, EXPORT_LINES, JOURNAL, LEDGER, TICKETS

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Strings that are easy to mishandle: case, whitespace, null tokens, composed and decomposed accents,
# CSV syntax, and two characters that sort differently in UTF-16 and code point order.
EDGE_CASE_TEXTS = [
    *(
        "a",
        "A",
        " a",
        "a ",
        "",
        "Unknown",
        "N/A",
        "null",
        "007",
        "#x",
        "\u00e9",
        "e\u0301",
    ),
    *(
        'say "x"',
        '"',
        "x,y",
        "back\\slash\\",
        "two\nlines",
        "crlf\r\nend",
        "\uff5e",
        "\U0001f6e2",
    ),
    None,
]
GEOUNITS = [
    "APG",
    "APG",
    "APG",
    "QTG",
    "QTG",
    "ECP",
    "NAO",
    "apg",
    "APG ",
    "A.`B",
    "ALL",
    "",
    None,
]
TICKET_IDS = [
    "",
    "a",
    "a.",
    "a..c",
    ".",
    "NA",
    " ",
    'q".1',
    "Unknown",
    "x\ny.1.2",
    None,
]


def at(text):
    """Parse an ISO timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_input_tables(input_dir, tables, part="part"):
    """Write one Parquet part per table to a new or existing input directory and return its path."""
    for table, rows in tables.items():
        table_dir = Path(input_dir, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), table_dir / f"{part}.parquet")
    return str(input_dir)


def generate_edge_case_tables(seed=1):
    """Generate all input tables with edge-case values and skew (a third of the rows on one key)."""
    chance = random.Random(seed)
    return {
        JOURNAL: awkward_journal(chance, 600),
        TICKETS: _generate_ticket_rows(chance, 500),
        LEDGER: _generate_ledger_rows(chance, 600),
        CAPACITY: _generate_capacity_rows(chance, 200),
        EXPORT_LINES: _generate_export_lines(chance),
    }


def awkward_journal(chance, count):
    rows = []
    for line_no in chance.sample(range(-50, 5 * count), count):
        # Cover the daylight saving time gap in Los Angeles on 12 March 2023.
        first_day = chance.choice([datetime(2023, 3, 9)] * 4 + [datetime(2023, 12, 28)])
        start = first_day + timedelta(
            chance.randrange(7), hours=chance.choice([0, 2.5, 8, 23])
        )
        duration = timedelta(
            hours=chance.choice([0, 0.25, 1, 3, 20, 24, 70, 400, -1, -30, 1e-9])
        )
        row = {
            "activity_id": _random_activity(chance),
            "geounit": chance.choice(GEOUNITS + ["N/A"]),
            "start_ts": _maybe_null(chance, start),
            "end_ts": _maybe_null(chance, start + duration),
        }
        if rows and chance.random() < 0.1:
            row = chance.choice(rows)
        rows.append(
            {**row, "line_no": line_no, "received_on": _random_received_date(chance)}
        )
    return rows


def _generate_ticket_rows(chance, count):
    sites = [
        {name: chance.choice(EDGE_CASE_TEXTS) for name in TICKETS.text_columns}
        | {"geounit": chance.choice(GEOUNITS)}
        for _ in range(25)
    ]
    rows = []
    for _ in range(count):
        end = datetime.combine(_random_date(chance), datetime.min.time())
        end += chance.choice(
            [timedelta(0), timedelta(hours=2.5), timedelta(1, microseconds=-1)]
        )
        row = chance.choice(sites[:3] * 5 + sites) | {
            "ticket_id": _random_ticket_id(chance, range(150)),
            "activity_id": chance.choice(
                [_random_activity(chance)] * 5 + ["NO-JOURNAL"]
            ),
            "well_name": chance.choice(EDGE_CASE_TEXTS + ["w" * 5000]),
            "start_ts": _maybe_null(
                chance, end - timedelta(days=chance.randint(-1, 3))
            ),
            "end_ts": _maybe_null(chance, end),
            "net_value": _random_amount(chance),
            "received_on": _random_received_date(chance),
        }
        rows.append(chance.choice(rows) if rows and chance.random() < 0.1 else row)
    return rows


def _generate_ledger_rows(chance, count):
    rows = []
    for _ in range(count):
        row = {name: chance.choice(EDGE_CASE_TEXTS) for name in LEDGER.text_columns} | {
            "ticket_number": chance.choice(
                ["ACCRUAL", *[_random_ticket_id(chance, range(50, 200))] * 2]
            ),
            "geounit": chance.choice(GEOUNITS + ["LEDGER-ONLY"]),
            "month_date": _maybe_null(chance, _random_date(chance)),
            "business_line": chance.choice(["WLES"] * 12 + ["wles", "WLES ", None]),
            "gl_category": chance.choice(
                ["Service Revenue"] * 12 + ["Product Revenue", None]
            ),
            "revenue": _random_amount(chance),
        }
        rows.append(chance.choice(rows) if rows and chance.random() < 0.1 else row)
    return rows


def _generate_capacity_rows(chance, count):
    invalid_months = [
        "2023-04",
        "2023/13",
        "2023/0",
        "FY24",
        " 2023/04",
        "2023/04\n",
        "2023/004",
        None,
    ]
    return [
        {
            "geounit": chance.choice([name for name in GEOUNITS if name != "NAO"]),
            "year_month": chance.choice(
                [
                    f"{day:%Y/%m}",
                    f"{day.year}/{day.month}",
                    chance.choice(invalid_months),
                ]
            ),
            "cell_month": chance.choice(
                [0.0, 0.25, chance.random(), chance.random(), NAN, None]
            ),
        }
        for day in (_random_date(chance) for _ in range(count))
    ]


def _generate_export_lines(chance):
    row_generators = {
        TICKETS: _generate_ticket_rows,
        JOURNAL: awkward_journal,
        LEDGER: _generate_ledger_rows,
        CAPACITY: _generate_capacity_rows,
    }
    files = {
        ("other", "a.csv"): ["n,n,,big", "1,-2,,1234567890123456789", "3,4.5,NA,1"]
    }
    for table, generate_rows in row_generators.items():
        headers = [field.header for field in table.delivered_fields]
        required_header = next(
            f.header for f in table.delivered_fields if f.format != "string"
        )
        layouts = {
            "a.csv": headers,
            "B.csv": chance.sample(headers, len(headers)) + ['Remark, "free"'],
            "no_first_column.csv": headers[1:],
            "no_required_column.csv": [
                name for name in headers if name != required_header
            ],
        }
        for name, layout in layouts.items():
            records = [
                _generate_csv_record(chance, table, layout, row)
                for row in generate_rows(chance, 70)
            ]
            header = _format_csv_line(layout, quote_all=name == "B.csv")
            files[table.name, name] = [header, *records, "", " ", header]
        files[table.name, "header_only.csv"] = [_format_csv_line(headers)]
        files[table.name, "empty_header.csv"] = ["", "x"]
        files[table.name, "broken_header.csv"] = ['"' + _format_csv_line(headers), "x"]
    lines = [
        {"feed": feed, "file_name": name, "line_no": 3 * index + 7, "line": line}
        for (feed, name), content in files.items()
        for index, line in enumerate(content)
    ]
    return chance.sample(lines, len(lines))


def _generate_csv_record(chance, table, layout, row):
    values_by_header = {
        field.header: row[field.name] for field in table.delivered_fields
    }
    fields = [
        _format_csv_value(chance, values_by_header.get(header, "note"))
        for header in layout
    ]
    if chance.random() < 0.15:
        fields[chance.randrange(len(fields))] = chance.choice(
            [
                "2023-02-30",
                "2023-1-5",
                "2023-01-05 24:00:00",
                "1,234.50",
                "1e3",
                "+1",
                "5.",
                " 7",
            ]
        )
    line = _format_csv_line(fields, quote_all=chance.random() < 0.3)
    malformed_lines = [
        line[: len(line) // 2],
        line + ",extra",
        'x"' + line,
        '"x"y' + line,
    ]
    return chance.choice(malformed_lines) if chance.random() < 0.1 else line


def _format_csv_value(chance, value):
    if value is None:
        return chance.choice(["", "NA", "NULL", "#N/A", "None"])
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}".removesuffix(
            chance.choice([" 00:00:00", ""])
        )
    return str(value).replace("\r", "").replace("\n", "\u2028")


def _format_csv_line(fields, quote_all=False):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


def _random_activity(chance):
    edge_case_id = chance.choice(["Unknown", "", "N/A", "oa-1", None, None])
    return chance.choice(
        ["CATCH-ALL"] * 3 + [f"OA-{chance.randrange(120)}"] * 5 + [edge_case_id]
    )


def _random_ticket_id(chance, job_numbers):
    base = f"{chance.choice(job_numbers)}.S1"
    suffixed = f"{base}.{chance.choice('aB')}"
    return chance.choice(
        [base, suffixed, suffixed, f"{suffixed}.9", chance.choice(TICKET_IDS)]
    )


def _random_date(chance):
    if chance.random() < 0.01:
        return date(2099, 12, 31)
    year, month = divmod(chance.randrange(2022 * 12 + 7, 2024 * 12 + 8), 12)
    return date(year, month + 1, chance.choice([1, 12, 25, 26, 28]))


def _random_amount(chance):
    typical_amount = chance.randrange(-100_000, 5_000_000) / 100
    return chance.choice([typical_amount] * 6 + [0.1, 0.2, -0.3, 0.0, -0.0, NAN, None])


def _random_received_date(chance):
    return chance.choice(
        [date(2023, 6, 1), *[date(2023, 12, 31)] * 2, date(2024, 1, 1)]
    )


def _maybe_null(chance, value):
    return None if chance.random() < 0.04 else value
